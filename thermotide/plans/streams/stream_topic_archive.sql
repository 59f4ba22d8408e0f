SELECT topic, partition_id, CAST(timezone('UTC', msg_time) AS DATE) AS day, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (msg_value IS NULL) AS null_payloads,
       CAST(coalesce(sum(octet_length(msg_key)), 0) AS BIGINT) AS key_bytes,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS payload_bytes
FROM sensor_messages
GROUP BY ALL
