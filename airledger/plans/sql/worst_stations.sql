WITH station_days AS (
    SELECT country, utc_day, location_id, location_name, count(*) AS reading_count,
        sum(aqi) / count(*) AS avg_aqi
    FROM valid_archive JOIN station_regions USING (location_id)
    GROUP BY ALL
)
SELECT country, utc_day,
    row_number() OVER (PARTITION BY country, utc_day ORDER BY avg_aqi DESC, location_id)::INTEGER
        AS row_no,
    location_id, location_name, reading_count, avg_aqi
FROM station_days
QUALIFY row_no <= 10
