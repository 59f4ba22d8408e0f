WITH stretches AS (
    SELECT *, count(*) FILTER (temperature <= 95) OVER (PARTITION BY device_id ORDER BY reading_time) AS stretch,
           lead(reading_time) OVER (PARTITION BY device_id ORDER BY reading_time) AS next_time
    FROM sensor_readings
    WHERE temperature IS NOT NULL
), overheated AS (
    SELECT * FROM stretches
    QUALIFY max(temperature) OVER (PARTITION BY device_id, stretch ORDER BY reading_time) > 100
)
SELECT device_id, min(reading_time) AS started_at, arg_max_null(next_time, reading_time) AS ended_at,
       count(*) AS readings, max(temperature) AS peak_temperature,
       first(reading_time ORDER BY temperature DESC, reading_time) AS peak_at
FROM overheated
GROUP BY device_id, stretch
