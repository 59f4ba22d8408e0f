WITH winners AS (
    SELECT topic, partition_id, msg_offset, true AS won
    FROM valid_messages
    QUALIFY arrival = max(arrival) OVER (PARTITION BY device_id, reading_time)
)
SELECT topic, partition_id, count(won) AS stored, count(*) - count(won) - count(reason) AS superseded,
       count(reason) AS rejected, max(msg_offset) + 1 AS next_offset
FROM checked_messages
LEFT JOIN winners USING (topic, partition_id, msg_offset)
GROUP BY ALL
