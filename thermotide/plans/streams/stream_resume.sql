WITH positions AS (
    SELECT topic, partition_id, first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS position
    FROM consumer_commits
    WHERE group_name = 'store-writer'
    GROUP BY ALL
), resumed AS (
    SELECT device_id, temperature, latitude, longitude, reading_time
    FROM valid_messages
    JOIN positions USING (topic, partition_id)
    WHERE msg_offset >= position
    QUALIFY arrival = max(arrival) OVER (PARTITION BY device_id, reading_time)
)
SELECT *, 'stream' AS origin FROM resumed
UNION ALL
SELECT *, 'store' FROM sensor_readings ANTI JOIN resumed USING (device_id, reading_time)
