SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY window_start DESC, location_id)::INTEGER
        AS row_no,
    windows.* EXCLUDE (utc_day)
FROM api_requests
JOIN stream_rolling_aggregates AS windows ON device_id = target_id AND utc_day::VARCHAR = day_text
WHERE endpoint = 'device_aggregates'
QUALIFY row_no <= coalesce(row_limit, 30)
