WITH judged AS (
    SELECT *,
        list_filter([
            if(pm25 BETWEEN 0 AND 500, NULL, 'pm25'),
            if(pm10 BETWEEN 0 AND 600, NULL, 'pm10'),
            if(co2 BETWEEN 250 AND 10000, NULL, 'co2'),
            if(temperature BETWEEN -50 AND 70, NULL, 'temperature'),
            if(humidity BETWEEN 0 AND 100, NULL, 'humidity'),
            if(aqi BETWEEN 0 AND 500, NULL, 'aqi')
        ], lambda signal: signal IS NOT NULL) AS failed,
        CASE WHEN NOT well_formed THEN 'MALFORMED'
            WHEN device_id IS NULL THEN 'NO_DEVICE'
            WHEN location_id IS NULL THEN 'NO_LOCATION'
            WHEN ts IS NULL THEN 'BAD_TIMESTAMP'
            WHEN len(failed) > 0 THEN 'INVALID_SIGNALS' END AS reason
    FROM parsed_messages
)
SELECT message_id, received_at, reason,
    if(reason = 'INVALID_SIGNALS', failed, []) AS failed_signals, payload
FROM judged
WHERE reason IS NOT NULL
