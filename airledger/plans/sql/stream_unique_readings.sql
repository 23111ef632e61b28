SELECT DISTINCT device_id, location_id, ts, pm25, pm10, co2, temperature, humidity, aqi
FROM valid_readings
