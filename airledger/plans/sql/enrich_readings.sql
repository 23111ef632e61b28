SELECT message_id, device_id, location_id, ts, utc_day, pm25, pm10, co2, temperature, humidity, aqi,
    anomaly_score, alert_level, quality_status, received_at AS processed_at,
    greatest((epoch_us(received_at) - epoch_us(ts)) // 1000, 0) AS processing_latency_ms
FROM assessed_readings JOIN sensor_messages USING (message_id)
