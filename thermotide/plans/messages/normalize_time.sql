SELECT topic, partition_id, msg_offset, time_ms, reading_time,
       strftime(make_timestamp(epoch_us(reading_time)), '%Y-%m-%d %H:%M:%SZ') AS time_text
FROM valid_messages
