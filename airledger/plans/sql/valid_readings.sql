-- The valid streamed readings, repeats included.
SELECT device_id, ts, utc_day, location_id, pm25, pm10, co2, temperature, humidity, aqi,
    anomaly_score, alert_level, quality_status, processed_at, processing_latency_ms, message_id
FROM enrich_readings
WHERE quality_status = 'VALID'
