WITH classified AS (
    SELECT received_at, quality_status,
        message_id = max(message_id) OVER (PARTITION BY device_id, ts, quality_status) AS wins
    FROM sensor_messages LEFT JOIN enrich_readings USING (message_id)
)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS received,
    count(*) FILTER (quality_status IS NULL) AS dropped_messages,
    count(*) FILTER (quality_status = 'INVALID') AS invalid_messages,
    count(*) FILTER (quality_status = 'VALID' AND NOT wins) AS superseded_messages,
    count(*) FILTER (quality_status = 'VALID' AND wins) AS stored_messages
FROM classified
GROUP BY ALL
