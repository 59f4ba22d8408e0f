SELECT device_id, max(temperature) AS max_temp FROM sensor_readings GROUP BY device_id
