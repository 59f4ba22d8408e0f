WITH covering AS (
    SELECT DISTINCT group_name, topic, partition_id, next_offset,
           min(committed_at) OVER (PARTITION BY group_name, topic, partition_id ORDER BY next_offset DESC) AS done_at
    FROM consumer_commits
), waiting AS (
    SELECT *
    FROM sensor_messages
    JOIN (SELECT DISTINCT group_name, topic, partition_id FROM consumer_commits) USING (topic, partition_id)
), latencies AS (
    SELECT w.group_name, w.topic, msg_time, epoch_ms(done_at) - epoch_ms(msg_time) AS latency
    FROM waiting w
    ASOF LEFT JOIN covering c
      ON c.group_name = w.group_name AND c.topic = w.topic AND c.partition_id = w.partition_id
         AND w.msg_offset < c.next_offset
)
SELECT group_name, topic, time_bucket(INTERVAL 1 HOUR, msg_time) AS hour_start, count(*) AS messages,
       count(*) FILTER (latency IS NULL) AS unprocessed, count(*) FILTER (latency > 5000) AS slow,
       avg(latency) AS mean_latency_ms, max(latency) AS max_latency_ms
FROM latencies
GROUP BY ALL
