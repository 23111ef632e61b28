SELECT * EXCLUDE (message_id, processed_at)
FROM alert_versions
QUALIFY message_id = max(message_id) OVER (PARTITION BY device_id, ts)
