SELECT device_id, count(temperature) AS temperature_count FROM sensor_readings GROUP BY device_id
