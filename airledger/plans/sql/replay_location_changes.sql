WITH requests AS (
    SELECT *, 'CREATE' AS operation, updated_at AS changed_at FROM locations
    UNION ALL BY NAME
    SELECT * FROM location_requests
    WHERE operation IN ('UPDATE', 'DELETE')
        OR change_id IN (SELECT change_id FROM create_locations WHERE outcome = 'APPLIED')
), since_creation AS (
    SELECT *, operation = 'CREATE' AS sets_all,
        row_number() OVER (PARTITION BY location_id ORDER BY change_id NULLS FIRST) AS turn
    FROM requests
    QUALIFY bool_or(sets_all) OVER (PARTITION BY location_id ORDER BY change_id NULLS FIRST)
)
SELECT location_id, row_number() OVER past::INTEGER AS version_no,
    arg_max_null(location_name, turn) FILTER (sets_all OR 'location_name' IN set_fields)
        OVER past AS location_name,
    arg_max_null(description, turn) FILTER (sets_all OR 'description' IN set_fields)
        OVER past AS description,
    arg_max_null(latitude, turn) FILTER (sets_all OR 'latitude' IN set_fields)
        OVER past AS latitude,
    arg_max_null(longitude, turn) FILTER (sets_all OR 'longitude' IN set_fields)
        OVER past AS longitude,
    arg_max_null(address, turn) FILTER (sets_all OR 'address' IN set_fields)
        OVER past AS address,
    arg_max_null(city, turn) FILTER (sets_all OR 'city' IN set_fields)
        OVER past AS city,
    arg_max_null(country, turn) FILTER (sets_all OR 'country' IN set_fields)
        OVER past AS country,
    changed_at AS valid_from, lead(changed_at) OVER past AS valid_to
FROM since_creation
WINDOW past AS (PARTITION BY location_id ORDER BY change_id NULLS FIRST)
QUALIFY NOT bool_or(operation = 'DELETE') OVER past
