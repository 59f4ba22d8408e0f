SELECT device_id, window_start, count(*) AS messages,
       max(temperature) AS max_temperature, min(temperature) AS min_temperature
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, make_timestamptz(time_ms * 1000))
              - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM valid_messages
    WHERE time_ms - epoch_ms(msg_time) BETWEEN -7200000 AND 300000)
GROUP BY ALL
