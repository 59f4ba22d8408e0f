SELECT * FROM sensor_readings WHERE CAST(timezone('UTC', reading_time) AS DATE) = DATE '2018-06-05'
