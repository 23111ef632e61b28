WITH judged AS (
    SELECT change_id, location_id, location_id IN (SELECT location_id FROM locations)
        AND change_id = min(change_id) OVER (PARTITION BY location_id) AS removes
    FROM location_changes
    WHERE operation = 'DELETE'
)
SELECT change_id, location_id, if(removes, 'APPLIED', 'NOT_FOUND') AS outcome,
    if(removes, location_name, NULL) AS location_name,
    count(device_id) FILTER (removes) AS orphaned_devices
FROM judged LEFT JOIN locations USING (location_id) LEFT JOIN devices USING (location_id)
GROUP BY ALL
