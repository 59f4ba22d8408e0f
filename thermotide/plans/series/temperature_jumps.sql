SELECT device_id, reading_time, temperature, lag(temperature) OVER series AS previous_temperature,
       CAST(temperature AS BIGINT) - previous_temperature AS delta,
       (epoch_ms(reading_time) - epoch_ms(lag(reading_time) OVER series)) // 1000 AS elapsed_seconds,
       coalesce(abs(CAST(lead(temperature) OVER series AS BIGINT) - previous_temperature) <= 5, false) AS is_spike
FROM sensor_readings
WHERE temperature IS NOT NULL
WINDOW series AS (PARTITION BY device_id ORDER BY reading_time)
QUALIFY abs(delta) >= 20 AND elapsed_seconds <= 3600
