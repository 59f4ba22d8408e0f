SELECT topic, partition_id, msg_offset, device_id AS message_key, payload
FROM valid_messages
QUALIFY arrival = min(arrival) OVER (PARTITION BY device_id, time_ms, temperature, latitude, longitude)
