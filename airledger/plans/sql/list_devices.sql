SELECT device_id, device_name, external_id, location_id, status,
    row_number() OVER (ORDER BY device_name NULLS FIRST, device_id) AS fleet_position,
    row_number() OVER (PARTITION BY location_id ORDER BY device_name NULLS FIRST, device_id)
        AS station_position
FROM devices
