SELECT topic, partition_id, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER log - 1 AS missing_offsets,
       lag(msg_time) OVER log AS time_before, msg_time AS time_after
FROM sensor_messages
WINDOW log AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing_offsets > 0
