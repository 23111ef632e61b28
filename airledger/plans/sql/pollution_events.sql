WITH RECURSIVE cells AS MATERIALIZED (
    SELECT location_id, hour_start, row_number() OVER (ORDER BY hour_start, location_id) AS cell
    FROM station_hourly
    WHERE avg_aqi >= 101
), links AS MATERIALIZED (
    SELECT own.cell, other.cell AS linked
    FROM cells AS own JOIN cells AS other USING (location_id)
    WHERE abs(epoch(own.hour_start) - epoch(other.hour_start)) = 3600
    UNION ALL
    SELECT own.cell, other.cell
    FROM cells AS own
    JOIN station_distances USING (location_id)
    JOIN cells AS other ON other.location_id = neighbour_id AND other.hour_start = own.hour_start
    WHERE distance_km <= 2
), reachable AS (
    SELECT cell AS origin, cell FROM cells
    UNION
    SELECT origin, linked FROM reachable JOIN links USING (cell) WHERE linked > origin
), origins AS (
    SELECT cell, min(origin) AS origin FROM reachable GROUP BY ALL
)
SELECT own.location_id, own.hour_start, opening.hour_start AS event_start,
    opening.location_id AS event_location_id,
    count(*) OVER (PARTITION BY origin) AS event_cells,
    count(DISTINCT own.location_id) OVER (PARTITION BY origin) AS event_stations
FROM cells AS own JOIN origins USING (cell) JOIN cells AS opening ON opening.cell = origin
