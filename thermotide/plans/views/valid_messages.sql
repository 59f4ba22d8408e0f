-- The valid messages with their second and their number in arrival order.
SELECT * REPLACE (CAST(temperature AS INTEGER) AS temperature),
       make_timestamptz(time_ms // 1000 * 1000000) AS reading_time,
       row_number() OVER (ORDER BY msg_time, topic, partition_id, msg_offset) AS arrival
FROM checked_messages
WHERE reason IS NULL
