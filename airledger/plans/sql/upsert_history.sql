WITH writes AS (
    SELECT *, 1 AS turn FROM stream_device_history
    UNION ALL BY NAME SELECT *, 2 AS turn FROM archived_readings
    UNION ALL BY NAME SELECT *, 3 AS turn FROM timed_submissions
), winners AS (
    SELECT device_id, ts, ts::DATE AS utc_day, location_id,
        pm25, pm10, co2, temperature, humidity, aqi
    FROM writes
    QUALIFY row_number() OVER (
        PARTITION BY device_id, ts ORDER BY turn DESC, submission_id DESC
    ) = 1
)
SELECT winners.*, anomaly_score, alert_level, quality_status, processed_at, processing_latency_ms
FROM winners LEFT JOIN stream_device_history USING (device_id, ts)
