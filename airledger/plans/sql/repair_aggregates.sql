SELECT device_id, location_id, window_start, window_end, utc_day, count(*) AS sample_count,
    avg(COLUMNS('^(pm25|pm10|co2|temperature|humidity|aqi)$')) AS "avg_\1", max(aqi) AS max_aqi,
    count(*) FILTER (cutoff IS NULL OR window_end > cutoff) AS live_count
FROM windowed_readings JOIN arrival_cutoffs USING (message_id)
GROUP BY ALL
HAVING live_count < sample_count
