SELECT device_id, CAST(timezone('UTC', reading_time) AS DATE) AS day, max(temperature) AS max_temperature,
       min(temperature) AS min_temperature, count(temperature) AS temperature_count
FROM resolved_readings
GROUP BY ALL
