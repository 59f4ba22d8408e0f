WITH RECURSIVE lives AS (
    SELECT device_id, count(*) AS readings, min(utc) AS first_at, max(utc) AS last_at,
           arg_min(latitude, utc) AS first_latitude, arg_min(longitude, utc) AS first_longitude,
           arg_max(latitude, utc) AS last_latitude, arg_max(longitude, utc) AS last_longitude
    FROM located_readings
    GROUP BY device_id
), links AS (
    SELECT later.device_id, earlier.device_id AS predecessor_id, later.readings
    FROM lives later
    LEFT JOIN lives earlier
      ON earlier.last_latitude = later.first_latitude AND earlier.last_longitude = later.first_longitude
         AND date_diff('second', earlier.last_at, later.first_at) BETWEEN 1 AND 3600
    QUALIFY row_number() OVER (PARTITION BY later.device_id ORDER BY earlier.last_at DESC, earlier.device_id) = 1
), chains AS (
    SELECT *, device_id AS sensor_id, 0 AS restarts FROM links WHERE predecessor_id IS NULL
    UNION ALL
    SELECT links.*, sensor_id, restarts + 1 FROM links JOIN chains ON chains.device_id = links.predecessor_id
)
SELECT device_id, predecessor_id, sensor_id, restarts, count(*) OVER (PARTITION BY sensor_id) AS sensor_devices,
       CAST(sum(readings) OVER (PARTITION BY sensor_id) AS BIGINT) AS sensor_readings
FROM chains
