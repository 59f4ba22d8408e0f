WITH offers AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, reading_time) + to_minutes(15 * unnest(range(10))) AS grid_time
    FROM sensor_readings
    WHERE temperature IS NOT NULL
)
SELECT device_id, grid_time, temperature, (epoch_ms(grid_time) - epoch_ms(reading_time)) // 1000 AS age_seconds
FROM offers
WHERE age_seconds BETWEEN 0 AND 7199
QUALIFY reading_time = max(reading_time) OVER (PARTITION BY device_id, grid_time)
