SELECT device_id, CAST(timezone('UTC', reading_time) AS DATE) AS day,
       max(temperature) AS max_temperature, min(temperature) AS min_temperature
FROM sensor_readings
WHERE day = DATE '2018-06-05'
GROUP BY ALL
