SELECT * EXCLUDE (created_at, updated_at),
    row_number() OVER (ORDER BY location_name NULLS FIRST, location_id) AS list_position
FROM locations
