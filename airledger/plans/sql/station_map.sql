WITH pinned AS (
    SELECT location_id, latitude AS lat, longitude AS lng
    FROM locations
    WHERE isfinite(latitude) AND isfinite(longitude)
), bounds AS (
    SELECT coalesce(min(lat) - 0.01, 0) AS min_lat, coalesce(max(lat) + 0.01, 1) AS max_lat,
        coalesce(min(lng) - 0.01, 0) AS min_lng, coalesce(max(lng) + 0.01, 1) AS max_lng
    FROM pinned
), health AS (
    SELECT location_id, count(*) AS sensors, list(severity) AS levels
    FROM device_status_board
    GROUP BY ALL
), framed AS (
    SELECT location_id, location_name, unnest(box)
    FROM (SELECT *, (SELECT bounds FROM bounds) AS box FROM locations)
)
SELECT location_id, location_name, coalesce(sensors, 0) AS device_count,
    CASE WHEN 'CRITICAL' IN levels THEN 'CRITICAL' WHEN 'WARNING' IN levels THEN 'WARNING'
        ELSE 'NORMAL' END AS severity,
    12 + (lng - min_lng) / greatest(max_lng - min_lng, 0.001) * 76 AS x,
    88 - (lat - min_lat) / greatest(max_lat - min_lat, 0.001) * 76 AS y,
    min_lat, max_lat, min_lng, max_lng
FROM framed LEFT JOIN pinned USING (location_id) LEFT JOIN health USING (location_id)
