WITH first_delivery AS (
    SELECT max(ts) - INTERVAL 2 MINUTE AS cutoff
    FROM valid_readings
    WHERE processed_at < '2025-11-11'
)
SELECT device_id, location_id, window_start, window_end, utc_day, count(*) AS sample_count,
    avg(COLUMNS('^(pm25|pm10|co2|temperature|humidity|aqi)$')) AS "avg_\1", max(aqi) AS max_aqi
FROM windowed_readings
WHERE processed_at < '2025-11-11'
    OR coalesce(window_end > (SELECT cutoff FROM first_delivery), true)
GROUP BY ALL
