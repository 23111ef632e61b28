WITH expected AS (
    SELECT location_id, unnest(range(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
        AS hour_start
    FROM station_hourly
    GROUP BY location_id
), missed AS (
    SELECT * FROM expected ANTI JOIN station_hourly USING (location_id, hour_start)
), estimates AS (
    SELECT near.location_id, hour_start,
        weighted_avg(avg_pm25, 1 / greatest(distance_km, 0.05)) AS estimated_pm25,
        count(*) AS neighbour_count, min(distance_km) AS nearest_km
    FROM nearest_stations AS near JOIN station_hourly AS other ON other.location_id = neighbour_id
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(neighbour_count, 0) AS neighbour_count)
FROM missed LEFT JOIN estimates USING (location_id, hour_start)
