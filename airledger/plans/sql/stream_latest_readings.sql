SELECT * EXCLUDE (utc_day, message_id)
FROM valid_readings
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, message_id DESC) = 1
