SELECT device_id, make_timestamptz(max(time_ms) * 1000) AS last_event_at, max(msg_time) AS last_heard_at,
       last(temperature ORDER BY time_ms, arrival) FILTER (temperature IS NOT NULL) AS temperature,
       last(latitude ORDER BY time_ms, arrival) FILTER (usable) AS latitude,
       last(longitude ORDER BY time_ms, arrival) FILTER (usable) AS longitude
FROM (
    SELECT *, abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0) AS usable
    FROM valid_messages
    WHERE time_ms <= epoch_ms(msg_time) + 86400000)
GROUP BY device_id
