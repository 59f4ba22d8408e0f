WITH devices AS (
    SELECT device_id, count(*) AS readings, list(temperature ORDER BY temperature) AS sorted,
           first(temperature ORDER BY frequency DESC, temperature) AS mode_temperature,
           avg(temperature) AS mean_temperature, stddev_pop(temperature) AS stddev_temperature
    FROM (SELECT *, count(*) OVER (PARTITION BY device_id, temperature) AS frequency FROM nominal_readings)
    GROUP BY device_id
)
SELECT device_id, readings,
       sorted[(5 * readings + 99) // 100] AS p05, sorted[(50 * readings + 99) // 100] AS p50,
       sorted[(95 * readings + 99) // 100] AS p95, sorted[(99 * readings + 99) // 100] AS p99,
       mode_temperature, mean_temperature, stddev_temperature
FROM devices
