SELECT msg_key, msg_value, topic, partition_id, msg_offset, msg_time FROM sensor_messages
