WITH pauses AS (
    SELECT *, time_ms - lag(time_ms) OVER (PARTITION BY device_id ORDER BY time_ms) AS pause FROM valid_messages
), numbered AS (
    SELECT *, count(*) FILTER (pause > 5400000) OVER (PARTITION BY device_id ORDER BY time_ms) AS number FROM pauses
)
SELECT device_id, make_timestamptz(min(time_ms) * 1000) AS session_start,
       make_timestamptz(max(time_ms) * 1000) AS session_end, count(*) AS messages,
       max(temperature) AS max_temperature, min(temperature) AS min_temperature
FROM numbered
GROUP BY device_id, number
