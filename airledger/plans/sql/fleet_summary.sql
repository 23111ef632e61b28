WITH fleet AS (
    SELECT (SELECT count(*) FROM locations) AS location_count, count(*) AS device_count,
        count(*) FILTER (severity != 'NORMAL') AS active_alerts,
        (SELECT arg_max(batch, batch_id) FROM stream_batch_metrics AS batch) AS newest
    FROM device_status_board
)
SELECT * EXCLUDE (newest), newest.batch_id, newest.records_processed, newest.invalid_records,
    newest.alerts_generated, newest.max_latency_ms,
    floor(newest.avg_latency_ms + 0.5)::BIGINT AS latency_ms
FROM fleet
