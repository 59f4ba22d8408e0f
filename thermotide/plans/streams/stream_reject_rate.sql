SELECT topic, time_bucket(INTERVAL 1 HOUR, msg_time) AS hour_start, count(*) AS messages,
       count(*) FILTER (reason = 'corrupt') AS corrupt, count(*) FILTER (reason = 'key_missing') AS key_missing,
       count(*) FILTER (reason = 'out_of_range') AS out_of_range,
       count(reason) / count(*) AS reject_share, count(reason) * 10 > count(*) AS alert
FROM checked_messages
GROUP BY ALL
