SELECT device_id, device_name, external_id, location_id, status,
    list_sort(list_distinct(metrics)) AS metrics, installed_at, location_name, last_seen_at,
    TIMESTAMPTZ '2025-11-10 12:00:00+00' AS updated_at
FROM devices JOIN locations USING (location_id)
