WITH writes AS (
    SELECT *, true AS sets_all, updated_at AS changed_at FROM locations
    UNION ALL BY NAME
    SELECT * FROM location_requests SEMI JOIN locations USING (location_id)
    WHERE operation = 'UPDATE'
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY change_id NULLS FIRST) AS turn
    FROM writes
)
SELECT location_id,
    arg_max_null(location_name, turn) FILTER (sets_all OR 'location_name' IN set_fields)
        AS location_name,
    arg_max_null(description, turn) FILTER (sets_all OR 'description' IN set_fields) AS description,
    arg_max_null(latitude, turn) FILTER (sets_all OR 'latitude' IN set_fields) AS latitude,
    arg_max_null(longitude, turn) FILTER (sets_all OR 'longitude' IN set_fields) AS longitude,
    arg_max_null(address, turn) FILTER (sets_all OR 'address' IN set_fields) AS address,
    arg_max_null(city, turn) FILTER (sets_all OR 'city' IN set_fields) AS city,
    arg_max_null(country, turn) FILTER (sets_all OR 'country' IN set_fields) AS country,
    max(created_at) AS created_at, arg_max(changed_at, turn) AS updated_at,
    count(change_id) AS updates_applied
FROM numbered
GROUP BY location_id
