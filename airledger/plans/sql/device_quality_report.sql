WITH spaced AS (
    SELECT *, epoch_ms(ts) - lag(epoch_ms(ts)) OVER (PARTITION BY device_id, utc_day ORDER BY ts)
        AS gap_ms
    FROM enrich_readings
)
SELECT device_id, utc_day, count(*) AS reading_count,
    count(*) FILTER (quality_status = 'INVALID') AS invalid_count,
    count(*) - count(DISTINCT ts) AS repeat_count,
    count(*) FILTER (processing_latency_ms > 120000) AS delayed_count,
    count(*) FILTER (ts > processed_at) AS future_count,
    count(DISTINCT location_id) AS location_count,
    nullif(max(gap_ms), 0) AS longest_gap_ms
FROM spaced
GROUP BY ALL
