SELECT device_id, time_bucket(INTERVAL 1 HOUR, reading_time) AS hour_start, count(*) AS readings,
       count(temperature) AS temperature_count, CAST(sum(temperature) AS BIGINT) AS temperature_sum,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       arg_min(temperature, reading_time) AS first_temperature,
       arg_max(temperature, reading_time) AS last_temperature
FROM sensor_readings
WHERE reading_time < TIMESTAMPTZ '2018-06-03 00:00:00+00'
GROUP BY ALL
