WITH fates AS (
    SELECT device_id, time_ms, count(arrival) AS deliveries, any_value(reading_time) AS reading_time
    FROM (SELECT DISTINCT device_id, time_ms FROM device_samples WHERE device_id IS NOT NULL AND time_ms IS NOT NULL)
    LEFT JOIN valid_messages USING (device_id, time_ms)
    GROUP BY ALL
)
SELECT f.device_id, count(*) AS samples, count(*) FILTER (deliveries = 0) AS lost,
       count(*) FILTER (deliveries = 1) AS delivered_once,
       count(*) FILTER (deliveries > 1) AS delivered_repeatedly,
       count(*) FILTER (deliveries > 0 AND s.device_id IS NULL) AS not_stored
FROM fates f
LEFT JOIN sensor_readings s ON s.device_id = f.device_id AND s.reading_time = f.reading_time
GROUP BY f.device_id
