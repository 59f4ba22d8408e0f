SELECT device_id, temperature, latitude, longitude, reading_time
FROM valid_messages
WHERE topic IN ('readings-main', 'readings-edge')
QUALIFY arrival = max(arrival) OVER (PARTITION BY device_id, reading_time)
