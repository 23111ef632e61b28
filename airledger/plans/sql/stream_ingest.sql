SELECT 'device_history' AS table_name, count(*) AS row_count,
    count(DISTINCT device_id) AS device_count, max(ts) AS newest,
    coalesce(sum(aqi), 0)::BIGINT AS control_total
FROM stream_device_history
UNION ALL
SELECT 'location_history', count(*), count(DISTINCT device_id), max(ts),
    coalesce(sum(aqi), 0)::BIGINT
FROM stream_location_history
UNION ALL
SELECT 'latest', count(*), count(DISTINCT device_id), max(ts), coalesce(sum(aqi), 0)::BIGINT
FROM stream_latest_readings
UNION ALL
SELECT 'alerts', count(*), count(DISTINCT device_id), max(ts),
    coalesce(sum(metric_value), 0)::BIGINT
FROM stream_alerts
UNION ALL
SELECT 'aggregates', count(*), count(DISTINCT device_id), max(window_start),
    coalesce(sum(sample_count), 0)::BIGINT
FROM stream_rolling_aggregates
UNION ALL
SELECT 'heartbeat', count(*), count(DISTINCT device_id), max(ts), NULL FROM stream_latest_readings
UNION ALL
SELECT 'metrics', NULL, NULL, NULL, count(*) FROM decode_messages
