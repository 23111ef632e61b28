WITH offers AS (
    SELECT *, 'HELD' AS origin FROM stream_device_history
    UNION ALL BY NAME SELECT *, 'CANDIDATE' AS origin FROM timed_submissions
), entries AS (
    SELECT * FROM offers
    QUALIFY row_number() OVER (
        PARTITION BY device_id, ts ORDER BY submission_id DESC NULLS LAST
    ) = 1
), kept AS (
    SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC) <= 60
)
SELECT device_id, ts, row_number() OVER (PARTITION BY device_id ORDER BY ts)::INTEGER AS row_no,
    origin, location_id, pm25, pm10, co2, temperature, humidity, aqi
FROM kept
