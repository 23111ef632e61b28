-- The station changes with their text trimmed.
SELECT change_id, changed_at, operation, location_id, set_fields, latitude, longitude,
    regexp_replace(COLUMNS('location_name|description|address|city|country'),
        '^[\s\v\pZ\x85\x{FEFF}]+|[\s\v\pZ\x85\x{FEFF}]+$', '', 'g')
FROM location_changes
