WITH hourly AS (
    SELECT device_id, date_trunc('hour', utc) AS hour_start, sum(temperature) / count(*) AS mean
    FROM nominal_readings
    GROUP BY ALL
)
SELECT device_a, device_b, count(*) AS shared_hours,
       CASE WHEN min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean) THEN corr(a.mean, b.mean) END AS correlation,
       avg(abs(a.mean - b.mean)) AS mean_abs_difference
FROM device_distances
JOIN hourly a ON a.device_id = device_a
JOIN hourly b ON b.device_id = device_b AND b.hour_start = a.hour_start
WHERE device_a < device_b AND distance_m <= 500
GROUP BY device_a, device_b
HAVING count(*) >= 24
