WITH judged AS (
    SELECT *, CASE
        WHEN location_id IN (SELECT location_id FROM locations)
            OR change_id > min(change_id) OVER (PARTITION BY location_id) THEN 'DUPLICATE_ID'
        WHEN coalesce(location_name, '') = '' OR latitude IS NULL OR longitude IS NULL
            THEN 'MISSING_FIELD'
        ELSE 'APPLIED' END AS outcome
    FROM location_requests
    WHERE operation = 'CREATE'
)
SELECT change_id, outcome, location_id, location_name, description, latitude, longitude, address,
    city, country, if(outcome = 'APPLIED', changed_at, NULL) AS created_at
FROM judged
