SELECT device_id, reading_time, count(temperature) OVER last_day AS temperature_count,
       min(temperature) OVER last_day AS min_temperature, max(temperature) OVER last_day AS max_temperature,
       avg(temperature) OVER last_day AS mean_temperature
FROM sensor_readings
WINDOW last_day AS (PARTITION BY device_id ORDER BY epoch_ms(reading_time) RANGE 86399000 PRECEDING)
