SELECT device_id, max(temperature) AS max_temperature, min(temperature) AS min_temperature
FROM sensor_readings
GROUP BY device_id
