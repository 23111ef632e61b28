SELECT location_id, own.hour_start, count(*)::INTEGER AS hours_covered,
    avg(span.avg_pm25) AS mean_pm25, avg(span.avg_pm10) AS mean_pm10, max(span.max_aqi) AS peak_aqi,
    (count(*) FILTER (span.avg_aqi >= 101))::INTEGER AS warning_hours
FROM station_hourly AS own JOIN station_hourly AS span USING (location_id)
WHERE span.hour_start BETWEEN own.hour_start - INTERVAL 23 HOUR AND own.hour_start
GROUP BY ALL
