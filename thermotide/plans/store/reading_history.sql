WITH versions AS (
    SELECT DISTINCT write_seq, device_id, temperature, latitude, longitude, reading_time FROM reading_writes
    UNION ALL
    SELECT NULL, * FROM sensor_readings
), steps AS (
    SELECT *, struct_pack(temperature, latitude, longitude) AS new_row,
           lag(struct_pack(temperature, latitude, longitude))
               OVER (PARTITION BY device_id, reading_time ORDER BY write_seq NULLS FIRST) AS old_row
    FROM versions
)
SELECT write_seq, device_id, reading_time, if(old_row IS NULL, 'insert', 'update') AS change_type,
       old_row.temperature AS old_temperature, temperature AS new_temperature,
       old_row IS NOT NULL AND (old_row.latitude, old_row.longitude) IS DISTINCT FROM (latitude, longitude)
           AS position_changed,
       lead(write_seq) OVER (PARTITION BY device_id, reading_time ORDER BY write_seq) AS superseded_by
FROM steps
WHERE write_seq IS NOT NULL AND new_row IS DISTINCT FROM old_row
