SELECT location_id, hour_start, count(*) AS reading_count,
    count(DISTINCT device_id) AS device_count,
    avg(COLUMNS('^(pm25|pm10|co2|temperature|humidity|aqi)$')) AS "avg_\1", max(aqi) AS max_aqi
FROM valid_archive
WHERE location_id IS NOT NULL
GROUP BY ALL
