-- Each direct submission once, with its time settled.
SELECT DISTINCT submission_id, device_id,
    date_trunc('millisecond', coalesce(ts, received_at)) AS ts,
    coalesce(ts, received_at)::DATE AS utc_day,
    location_id, pm25, pm10, co2, temperature, humidity, aqi
FROM direct_readings
