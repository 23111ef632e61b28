SELECT device_id, external_id, device_name, location_id, status
FROM devices ANTI JOIN locations USING (location_id)
