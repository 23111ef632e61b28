SELECT * EXCLUDE (message_id)
FROM valid_readings
QUALIFY message_id = max(message_id) OVER (PARTITION BY device_id, ts)
