WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY reading_time)
              - row_number() OVER (PARTITION BY device_id, temperature ORDER BY reading_time) AS run
    FROM sensor_readings
    WHERE temperature IS NOT NULL
)
SELECT device_id, min(reading_time) AS run_start, max(reading_time) AS run_end, temperature, count(*) AS readings
FROM numbered
GROUP BY device_id, temperature, run
HAVING readings >= 10 AND epoch(run_end) - epoch(run_start) >= 3600
