WITH readings AS (
    SELECT *, min(epoch_ms(msg_time)) OVER reading AS arrival_ms,
           min(epoch_ms(msg_time)) OVER reading - time_ms AS delay
    FROM valid_messages
    WINDOW reading AS (PARTITION BY device_id, time_ms)
    QUALIFY arrival = max(arrival) OVER reading
), uploads AS (
    SELECT device_id, min(delay) AS delay FROM readings WHERE abs(delay) <= 2592000000 GROUP BY device_id, arrival_ms
), offsets AS (
    SELECT device_id, list(delay ORDER BY delay)[(count(*) + 1) // 2] AS offset_ms
    FROM uploads
    GROUP BY device_id
    HAVING count(*) >= 5
)
SELECT device_id, time_ms, temperature, latitude, longitude, offset_ms,
       CASE WHEN abs(delay) > 2592000000 THEN 'arrival' WHEN abs(offset_ms) >= 60000 THEN 'shifted' ELSE 'kept' END AS action,
       make_timestamptz(1000 * CASE action WHEN 'arrival' THEN arrival_ms WHEN 'shifted' THEN time_ms + offset_ms
                                           ELSE time_ms END) AS corrected_time
FROM readings
LEFT JOIN offsets USING (device_id)
