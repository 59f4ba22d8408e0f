-- The last valid arrival per device and second.
SELECT device_id, temperature, latitude, longitude, reading_time
FROM valid_messages
QUALIFY arrival = max(arrival) OVER (PARTITION BY device_id, reading_time)
