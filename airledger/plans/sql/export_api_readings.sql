SELECT device_id AS deviceId, location_id AS locationId,
    strftime(ts::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%gZ') AS "timestamp",
    pm25, pm10, co2, temperature, humidity, aqi,
    anomaly_score AS anomalyScore, alert_level AS alertLevel, quality_status AS qualityStatus,
    strftime(processed_at::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%gZ') AS processedAt,
    coalesce(processing_latency_ms, 0) AS processingLatencyMs
FROM migrate_history_schema
