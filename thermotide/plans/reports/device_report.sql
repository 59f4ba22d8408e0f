SELECT device_id, max(temperature) AS max_temperature, min(temperature) AS min_temperature,
       count(temperature) AS temperature_count,
       max(temperature) FILTER (on_day) AS day_max_temperature,
       min(temperature) FILTER (on_day) AS day_min_temperature
FROM (SELECT *, CAST(timezone('UTC', reading_time) AS DATE) = DATE '2018-06-05' AS on_day FROM sensor_readings)
GROUP BY device_id
