WITH positions AS (
    SELECT group_name, topic, partition_id, max(next_offset) AS furthest,
           first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS position
    FROM consumer_commits
    GROUP BY ALL
)
SELECT group_name, topic, partition_id, position AS next_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (msg_offset >= position) AS pending_messages,
       min(msg_time) FILTER (msg_offset >= position) AS oldest_pending_at,
       count(*) FILTER (msg_offset >= position AND msg_offset < furthest) AS replayed_messages
FROM positions
LEFT JOIN sensor_messages USING (topic, partition_id)
GROUP BY ALL
