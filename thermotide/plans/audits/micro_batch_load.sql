WITH batches AS (
    SELECT hour_start, hour_start + to_seconds(5 * unnest(range(720))) AS batch_start
    FROM (SELECT DISTINCT time_bucket(INTERVAL 1 HOUR, msg_time) AS hour_start FROM sensor_messages)
), loads AS (
    SELECT hour_start, batch_start, count(msg_time) AS size
    FROM batches
    LEFT JOIN sensor_messages ON time_bucket(INTERVAL 5 SECONDS, msg_time) = batch_start
    GROUP BY ALL
)
SELECT hour_start, CAST(sum(size) AS BIGINT) AS messages, count(*) FILTER (size = 0) AS empty_batches,
       list(size ORDER BY size)[360] AS median_messages, list(size ORDER BY size)[713] AS p99_messages,
       max(size) AS peak_messages, first(batch_start ORDER BY size DESC, batch_start) AS peak_start
FROM loads
GROUP BY hour_start
