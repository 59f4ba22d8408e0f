WITH accepted AS (
    SELECT device_id, CAST(temperature AS INTEGER) AS temperature, time_ms,
           CASE WHEN isfinite(coords.latitude) THEN coords.latitude END AS latitude,
           CASE WHEN isfinite(coords.longitude) THEN coords.longitude END AS longitude
    FROM device_samples
    WHERE device_id != '' AND time_ms BETWEEN -62135596800000 AND 253402300799999
      AND coalesce(device_samples.temperature, 0) BETWEEN -2147483648 AND 2147483647
)
SELECT device_id, temperature, latitude, longitude, make_timestamptz(time_ms // 1000 * 1000000) AS reading_time
FROM accepted
QUALIFY row_number() OVER (
    PARTITION BY device_id, time_ms // 1000
    ORDER BY time_ms DESC, temperature DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1
