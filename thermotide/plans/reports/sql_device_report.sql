SELECT device_id, max(temperature) AS max_temp, count(temperature) AS temperature_count,
       count(*) FILTER (CAST(timezone('UTC', reading_time) AS DATE) = DATE '2018-06-05') AS day_readings
FROM sensor_readings
GROUP BY device_id
