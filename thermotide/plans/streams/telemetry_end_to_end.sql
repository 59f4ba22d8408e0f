WITH stored AS (
    SELECT device_id, temperature, time_ms // 86400000 = DATE '2018-06-05' - DATE '1970-01-01' AS on_day
    FROM device_samples
    WHERE device_id != '' AND time_ms BETWEEN -62135596800000 AND 253402300799999
      AND coalesce(temperature, 0) BETWEEN -2147483648 AND 2147483647
    QUALIFY row_number()
        OVER (PARTITION BY device_id, time_ms // 1000 ORDER BY time_ms DESC, temperature DESC NULLS LAST) = 1
)
SELECT device_id, CAST(max(temperature) AS INTEGER) AS max_temperature,
       CAST(min(temperature) AS INTEGER) AS min_temperature, count(temperature) AS temperature_count,
       CAST(max(temperature) FILTER (on_day) AS INTEGER) AS day_max_temperature,
       CAST(min(temperature) FILTER (on_day) AS INTEGER) AS day_min_temperature
FROM stored
GROUP BY device_id
