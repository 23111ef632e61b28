WITH scoped AS (
    SELECT *, unnest(['STATION', 'CITY', 'COUNTRY', 'FLEET']) AS scope
    FROM backfill_archive JOIN station_regions USING (location_id)
    WHERE quality_status = 'VALID'
)
SELECT utc_day, scope, if(scope = 'FLEET', '*', country) AS country,
    if(scope IN ('STATION', 'CITY'), city, '*') AS city,
    if(scope = 'STATION', location_id, '*') AS location_id,
    count(*) AS reading_count, count(DISTINCT device_id) AS device_count,
    count(*) FILTER (alert_level != 'NORMAL') AS alert_count,
    avg(pm25) AS avg_pm25, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi
FROM scoped
GROUP BY 1, 2, 3, 4, 5
