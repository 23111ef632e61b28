-- Each device's hourly mean of each measure, with the mean and median of its station's others.
WITH hours AS (
    SELECT device_id, location_id, hour_start, signal_name, avg(level) AS level
    FROM valid_archive UNPIVOT (level FOR signal_name IN (pm25, pm10, co2, temperature, humidity))
    GROUP BY ALL
)
SELECT own.*, avg(other.level) AS others_mean, median(other.level) AS others_median
FROM hours AS own JOIN hours AS other USING (location_id, hour_start, signal_name)
WHERE own.device_id != other.device_id
GROUP BY ALL
