WITH timed AS (
    SELECT device_id, epoch_ms(msg_time) - time_ms AS delay,
           max(time_ms) OVER (PARTITION BY device_id ORDER BY arrival) - time_ms AS setback
    FROM valid_messages
)
SELECT device_id, count(*) AS messages, count(*) FILTER (setback > 0) AS out_of_order,
       max(setback) AS max_setback_ms, min(delay) AS min_delay_ms,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_ms, max(delay) AS max_delay_ms
FROM timed
GROUP BY device_id
