WITH positions AS (
    SELECT topic, partition_id, first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS position
    FROM consumer_commits
    WHERE group_name = 'store-writer'
    GROUP BY ALL
), extents AS (
    SELECT topic, partition_id, max(msg_offset) + 1 AS last,
           coalesce(min(msg_offset) FILTER (msg_time >= TIMESTAMPTZ '2018-06-12 00:00:00+00'), max(msg_offset) + 1) AS cut
    FROM sensor_messages
    GROUP BY ALL
), runs AS (
    SELECT topic, partition_id, coalesce(position, cut) AS start_offset,
           greatest(start_offset, cut) AS handover_offset, greatest(start_offset, last) AS final_offset
    FROM extents
    LEFT JOIN positions USING (topic, partition_id)
)
SELECT topic, partition_id, start_offset, handover_offset, final_offset,
       count(*) FILTER (msg_offset >= start_offset AND msg_offset < handover_offset) AS first_messages,
       count(*) FILTER (msg_offset >= handover_offset) AS second_messages,
       count(reason) FILTER (msg_offset >= start_offset) AS rejected
FROM runs
JOIN checked_messages USING (topic, partition_id)
GROUP BY ALL
