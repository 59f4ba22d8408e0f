WITH centred AS (
    SELECT device_id, reading_time, temperature,
           median(CAST(temperature AS DOUBLE)) OVER (PARTITION BY device_id) AS median_temperature
    FROM sensor_readings
    WHERE temperature IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY device_id) >= 20
)
SELECT *, median(abs(temperature - median_temperature)) OVER (PARTITION BY device_id) AS median_deviation,
       (temperature - median_temperature) / greatest(median_deviation, 1) AS score
FROM centred
QUALIFY abs(score) > 5
