-- Each device's latest usable coordinates.
SELECT device_id, latitude, longitude
FROM located_readings
QUALIFY reading_time = max(reading_time) OVER (PARTITION BY device_id)
