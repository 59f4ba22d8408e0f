SELECT device_id, CAST(timezone('America/St_Johns', reading_time) AS DATE) AS local_day,
       count(*) AS readings, count(temperature) AS temperature_count,
       max(temperature) AS max_temperature,
       first(reading_time ORDER BY temperature DESC, reading_time) FILTER (temperature IS NOT NULL) AS max_at,
       min(temperature) AS min_temperature,
       first(reading_time ORDER BY temperature, reading_time) FILTER (temperature IS NOT NULL) AS min_at
FROM sensor_readings
GROUP BY ALL
