WITH offers AS (
    SELECT *, 'HELD' AS origin FROM stream_latest_readings
    UNION ALL BY NAME SELECT *, 'CANDIDATE' AS origin FROM timed_submissions
    UNION ALL BY NAME SELECT device_id, 'EMPTY' AS origin FROM devices
)
SELECT device_id, origin, ts, location_id, pm25, pm10, co2, temperature, humidity, aqi, alert_level
FROM offers
QUALIFY row_number() OVER (
    PARTITION BY device_id ORDER BY ts DESC NULLS LAST, submission_id DESC NULLS LAST
) = 1
