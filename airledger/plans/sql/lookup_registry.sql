WITH entries AS (
    SELECT 'device' AS endpoint, device_id AS target_id, device_id AS entity_id,
        device_name AS entity_name
    FROM devices
    UNION ALL SELECT 'external_id', external_id, device_id, device_name FROM devices
    UNION ALL SELECT 'location', location_id, location_id, location_name FROM locations
)
SELECT request_id, endpoint, entity_id IS NOT NULL AS found, entity_id, entity_name
FROM api_requests LEFT JOIN entries USING (endpoint, target_id)
WHERE endpoint IN ('device', 'external_id', 'location')
