WITH refreshed AS (
    SELECT *, 'STORED' AS origin
    FROM alert_versions
    WHERE processed_at < '2025-11-11'
    QUALIFY message_id = max(message_id) OVER (PARTITION BY device_id, ts)
), entries AS (
    SELECT * FROM refreshed
    UNION ALL BY NAME
    SELECT notices.*, 'LIVE' AS origin, 'AIR_QUALITY' AS alert_type, 'AQI' AS metric,
        0 AS metric_value, 0 AS threshold, 0 AS anomaly_score
    FROM stream_live_alerts AS notices JOIN stream_change_feed USING (device_id, ts)
    WHERE processed_at >= '2025-11-11'
)
SELECT device_id,
    row_number() OVER (PARTITION BY device_id ORDER BY origin, ts DESC)::INTEGER AS row_no,
    origin, ts, location_id, alert_level, alert_type, message, metric, metric_value, threshold,
    anomaly_score
FROM entries
QUALIFY row_no <= 5
