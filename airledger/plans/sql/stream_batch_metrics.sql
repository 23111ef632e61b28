SELECT floor(epoch(processed_at) / 60)::BIGINT AS batch_id,
    max(processed_at) AS updated_at,
    count(*) AS records_processed,
    count(*) FILTER (quality_status = 'INVALID') AS invalid_records,
    count(*) FILTER (alert_level IN ('WARNING', 'CRITICAL')) AS alerts_generated,
    avg(processing_latency_ms) AS avg_latency_ms,
    max(processing_latency_ms) AS max_latency_ms
FROM enrich_readings
GROUP BY ALL
