WITH RECURSIVE reachable AS (
    SELECT device_id, device_id AS origin FROM device_positions
    UNION
    SELECT device_b, origin
    FROM reachable
    JOIN device_distances ON device_a = device_id AND distance_m <= 500 AND origin < device_b
), members AS (
    SELECT device_id, min(origin) AS site_id FROM reachable GROUP BY device_id
), sites AS (
    SELECT site_id, count(DISTINCT device_id) AS site_devices,
           max(temperature) AS site_max_temperature, min(temperature) AS site_min_temperature
    FROM members
    JOIN sensor_readings USING (device_id)
    GROUP BY site_id
)
SELECT * FROM members JOIN sites USING (site_id)
