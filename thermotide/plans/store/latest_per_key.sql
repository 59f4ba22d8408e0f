SELECT *
FROM winning_writes
JOIN (SELECT device_id, reading_time, count(DISTINCT write_seq) AS versions FROM reading_writes GROUP BY ALL)
     USING (device_id, reading_time)
