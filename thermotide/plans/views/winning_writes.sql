-- The last write per device and second.
SELECT device_id, temperature, latitude, longitude, reading_time, write_seq
FROM reading_writes
QUALIFY row_number() OVER (PARTITION BY device_id, reading_time ORDER BY write_seq DESC) = 1
