WITH steps AS (
    SELECT device_id, temperature, latitude, longitude, reading_time, 0 AS stage, 0 AS turn FROM sensor_readings
    UNION ALL
    SELECT device_id, temperature, latitude, longitude, reading_time,
           if(msg_time < TIMESTAMPTZ '2018-06-08 00:00:00+00', 1, 3), arrival
    FROM valid_messages
    UNION ALL
    SELECT device_id, temperature, latitude, longitude, reading_time, 2, write_seq FROM winning_writes
)
SELECT device_id, temperature, latitude, longitude, reading_time
FROM steps
WHERE stage IN (1, 3) OR CAST(make_timestamp(epoch_us(reading_time)) AS DATE) != DATE '2018-06-06'
QUALIFY row_number() OVER (PARTITION BY device_id, reading_time ORDER BY stage DESC, turn DESC) = 1
