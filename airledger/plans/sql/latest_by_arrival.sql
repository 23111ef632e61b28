SELECT device_id, floor(epoch(processed_at) / 60)::BIGINT AS batch_id, ts, location_id,
    pm25, pm10, co2, temperature, humidity, aqi, alert_level,
    max(ts) OVER (PARTITION BY device_id) AS newest_ts, ts < newest_ts AS moved_back
FROM valid_readings
QUALIFY row_number() OVER (
    PARTITION BY device_id ORDER BY batch_id DESC, ts DESC, message_id DESC
) = 1
