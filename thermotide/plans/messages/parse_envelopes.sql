SELECT topic, partition_id, msg_offset, is_corrupt, device_id, temperature, latitude, longitude, time_ms
FROM parsed_messages
