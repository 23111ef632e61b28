-- The archived readings whose signals are all plausible.
SELECT * REPLACE (ts::DATE AS utc_day), date_trunc('hour', ts) AS hour_start
FROM archived_readings
WHERE pm25 BETWEEN 0 AND 500 AND pm10 BETWEEN 0 AND 600 AND co2 BETWEEN 250 AND 10000
    AND temperature BETWEEN -50 AND 70 AND humidity BETWEEN 0 AND 100 AND aqi BETWEEN 0 AND 500
