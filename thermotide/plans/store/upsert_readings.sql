SELECT w.* EXCLUDE (write_seq),
       CASE WHEN s.device_id IS NULL THEN 'inserted'
            WHEN (s.temperature, s.latitude, s.longitude)
                 IS NOT DISTINCT FROM (w.temperature, w.latitude, w.longitude) THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM winning_writes w
LEFT JOIN sensor_readings s ON s.device_id = w.device_id AND s.reading_time = w.reading_time
UNION ALL
SELECT *, 'untouched' FROM sensor_readings ANTI JOIN reading_writes USING (device_id, reading_time)
