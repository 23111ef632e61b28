SELECT location_id,
    row_number() OVER (PARTITION BY location_id ORDER BY distance_km, neighbour_id)::INTEGER
        AS row_no,
    neighbour_id, distance_km
FROM station_distances
WHERE distance_km <= 10
QUALIFY row_no <= 3
