WITH counts AS (
    SELECT (SELECT count(*) FROM locations) AS location_count, count(*) AS device_count,
        count(*) FILTER (metrics IS NULL OR len(metrics) < 6) AS incomplete_devices
    FROM devices
)
SELECT *, location_count >= 3 AS enough_locations, device_count >= 3 AS enough_devices,
    incomplete_devices = 0 AS metrics_complete,
    enough_locations AND enough_devices AND metrics_complete AS ready
FROM counts
