SELECT message_id, device_id, location_id, ts, cutoff, count(*)::INTEGER AS lost_windows
FROM windowed_readings JOIN arrival_cutoffs USING (message_id)
WHERE window_end <= cutoff
GROUP BY ALL
