WITH per_device AS (
    SELECT CAST(utc AS DATE) AS day, cell_y, cell_x, device_id, count(*) AS taken,
           min(temperature) AS low, max(temperature) AS high, avg(temperature) AS mean
    FROM located_readings
    WHERE temperature BETWEEN 0 AND 130
    GROUP BY ALL
)
SELECT day, cell_y, cell_x, CAST(sum(taken) AS BIGINT) AS readings, count(*) AS devices,
       min(low) AS min_temperature, max(high) AS max_temperature, avg(mean) AS mean_temperature
FROM per_device
GROUP BY ALL
