SELECT device_id, temperature, latitude, longitude, reading_time FROM sensor_readings
