WITH merged AS (
    SELECT device_id, reading_time, temperature, true AS written FROM winning_writes
    UNION ALL
    SELECT device_id, reading_time, temperature, false
    FROM sensor_readings ANTI JOIN reading_writes USING (device_id, reading_time)
)
SELECT device_id, CAST(timezone('UTC', reading_time) AS DATE) AS day, count(*) AS readings,
       count(temperature) AS temperature_count, max(temperature) AS max_temperature,
       min(temperature) AS min_temperature, bool_or(written) AS refreshed
FROM merged
GROUP BY ALL
