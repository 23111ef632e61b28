WITH candidates AS (
    SELECT *, date_trunc('second', processed_at) AS poll_at
    FROM valid_readings
    QUALIFY row_number() OVER (
        PARTITION BY device_id, poll_at ORDER BY ts DESC, message_id DESC
    ) = 1
)
SELECT device_id, ts, poll_at, * EXCLUDE (device_id, ts, poll_at, utc_day, message_id)
FROM candidates
QUALIFY ts > greatest(to_timestamp(0), max(ts) OVER (
    PARTITION BY device_id ORDER BY poll_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
))
