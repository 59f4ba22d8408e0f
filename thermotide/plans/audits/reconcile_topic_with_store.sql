SELECT device_id, reading_time,
       CASE WHEN s.device_id IS NULL THEN 'missing_in_store'
            WHEN t.device_id IS NULL THEN 'missing_in_topic'
            WHEN t.temperature IS DISTINCT FROM s.temperature
                 OR t.latitude IS DISTINCT FROM if(isnan(s.latitude), NULL, s.latitude)
                 OR t.longitude IS DISTINCT FROM if(isnan(s.longitude), NULL, s.longitude) THEN 'differs' END AS finding,
       t.temperature AS topic_temperature, s.temperature AS store_temperature
FROM resolved_readings t
FULL JOIN sensor_readings s USING (device_id, reading_time)
WHERE finding IS NOT NULL
  AND CAST(timezone('UTC', reading_time) AS DATE) IN (DATE '2018-06-05', DATE '2018-06-06')
