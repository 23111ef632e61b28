WITH refreshes(refresh_no, shown_day, until) AS (
    VALUES (1, DATE '2025-11-10', TIMESTAMPTZ '2025-11-11'), (2, DATE '2025-11-11', 'infinity')
), stored AS (
    SELECT *
    FROM valid_readings JOIN refreshes ON processed_at < until
    QUALIFY message_id = max(message_id) OVER (PARTITION BY refresh_no, device_id, ts)
), states AS (
    SELECT refresh_no, device_id, max(ts) AS newest, arg_max(aqi, ts) AS newest_aqi,
        arg_max(alert_level, ts) AS severity,
        (list(aqi ORDER BY ts DESC) FILTER (utc_day = shown_day))[:60] AS readings
    FROM stored
    GROUP BY ALL
), windows AS (
    SELECT refresh_no, device_id, location_id, window_start, floor(avg(aqi) + 0.5)::INTEGER AS mean
    FROM windowed_readings JOIN refreshes ON processed_at < until AND utc_day = shown_day
    WHERE processed_at < '2025-11-11' OR coalesce(
        window_end > (SELECT max(newest) - INTERVAL 2 MINUTE FROM states WHERE refresh_no = 1), true
    )
    GROUP BY ALL
), trends AS (
    SELECT refresh_no, device_id, list(mean ORDER BY window_start DESC, location_id)[:60] AS means
    FROM windows
    GROUP BY ALL
), alerts AS (
    SELECT refresh_no, device_id, ts, arg_max(message, message_id) AS caption
    FROM alert_versions JOIN refreshes ON processed_at < until AND utc_day = shown_day
    GROUP BY ALL
), listed AS (
    SELECT refresh_no, device_id, list(caption ORDER BY ts DESC)[:60] AS captions
    FROM alerts
    GROUP BY ALL
), newest_metrics AS (
    SELECT *
    FROM refreshes LEFT JOIN stream_batch_metrics ON updated_at < until
    QUALIFY row_number() OVER (PARTITION BY refresh_no ORDER BY batch_id DESC) = 1
)
SELECT refresh_no, device_id, board.location_name, newest AS ts, newest_aqi AS aqi,
    coalesce(states.severity, 'NORMAL') AS severity,
    greatest(known.last_seen_at, newest) AS last_seen_at,
    coalesce(list_reverse(readings), []) AS reading_trend,
    coalesce(list_reverse(means), []) AS window_trend, coalesce(captions, []) AS alert_messages,
    batch_id, records_processed, invalid_records, alerts_generated, avg_latency_ms, max_latency_ms
FROM (SELECT *, unnest([1, 2]) AS refresh_no FROM device_status_board) AS board
JOIN newest_metrics USING (refresh_no)
LEFT JOIN sync_sensor_metadata AS known USING (device_id)
LEFT JOIN states USING (refresh_no, device_id)
LEFT JOIN trends USING (refresh_no, device_id)
LEFT JOIN listed USING (refresh_no, device_id)
