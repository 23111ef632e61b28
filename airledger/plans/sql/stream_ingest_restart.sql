WITH counts AS (
    SELECT device_id, count(DISTINCT ts) AS history_rows,
        count(DISTINCT (ts, location_id)) AS location_rows,
        count(DISTINCT ts) FILTER (alert_level != 'NORMAL') AS alert_rows
    FROM valid_readings
    GROUP BY ALL
)
SELECT counts.*, ts AS latest_ts, aqi AS latest_aqi, ts AS last_seen_at,
    (SELECT count(*) FROM decode_messages) AS total_records
FROM counts JOIN stream_latest_readings USING (device_id)
