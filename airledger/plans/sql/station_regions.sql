-- Each station's country and city, with a stand-in where they are missing.
SELECT location_id, location_name, coalesce(nullif(country, ''), 'Unknown') AS country,
    coalesce(nullif(city, ''), 'Unknown') AS city
FROM locations
