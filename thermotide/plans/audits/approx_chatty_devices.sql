SELECT CAST(timezone('UTC', msg_time) AS DATE) AS day, device_id,
       CAST(sum(count(*)) OVER (PARTITION BY day) AS BIGINT) AS day_messages, count(*) AS estimated_messages
FROM valid_messages
GROUP BY day, device_id
QUALIFY estimated_messages * 50 >= day_messages
