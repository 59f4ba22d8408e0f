WITH top_keys AS (
    SELECT topic, partition_id, msg_key, count(*) AS sent
    FROM sensor_messages
    WHERE octet_length(msg_key) > 0
    GROUP BY topic, partition_id, msg_key
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY sent DESC, msg_key) = 1
), loads AS (
    SELECT topic, partition_id, count(*) AS messages,
           CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS payload_bytes,
           count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share,
           count(*) FILTER (coalesce(octet_length(msg_key), 0) = 0) AS unkeyed_messages,
           count(DISTINCT msg_key) FILTER (octet_length(msg_key) > 0) AS distinct_keys
    FROM sensor_messages
    GROUP BY topic, partition_id
)
SELECT loads.*, decode(msg_key) AS top_key, coalesce(sent, 0) AS top_key_messages
FROM loads
LEFT JOIN top_keys USING (topic, partition_id)
