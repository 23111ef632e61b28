SELECT device_id, ts, utc_day, location_id, pm25, pm10, co2, temperature, humidity, aqi,
    quality_status, anomaly_score, alert_level
FROM assessed_readings
WHERE message_id IS NULL
