WITH active AS (
    SELECT DISTINCT device_id, CAST(timezone('UTC', reading_time) AS DATE) AS day FROM sensor_readings
), marked AS (
    SELECT day,
           day = min(day) OVER (PARTITION BY device_id) AS is_new,
           day = max(day) OVER (PARTITION BY device_id) AS is_last,
           EXISTS (SELECT 1 FROM active b WHERE b.device_id = a.device_id AND b.day = a.day - 1) AS continues
    FROM active a
)
SELECT day, count(*) AS active_devices, count(*) FILTER (is_new) AS new_devices,
       count(*) FILTER (continues) AS continuing_devices,
       count(*) FILTER (NOT is_new AND NOT continues) AS returning_devices,
       count(*) FILTER (is_last) AS last_seen_devices
FROM marked
GROUP BY day
