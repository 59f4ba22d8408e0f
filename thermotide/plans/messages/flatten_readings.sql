WITH flat AS (
    SELECT device_id, coords.latitude, coords.longitude, temperature,
           CASE WHEN time_ms BETWEEN -62135596800000 AND 253402300799999
                THEN make_timestamptz(time_ms // 1000 * 1000000) END AS reading_time
    FROM device_samples
), clocks AS (
    SELECT *, timezone('UTC', reading_time) AS utc, timezone('America/St_Johns', reading_time) AS wall,
           date_diff('minute', wall, utc) AS behind
    FROM flat
)
SELECT device_id, latitude, longitude, temperature, reading_time,
       strftime(utc, '%Y-%m-%d %H:%M:%SZ') AS time_text,
       strftime(wall, '%Y-%m-%d %H:%M:%S') || printf('-%02d:%02d', behind // 60, behind % 60)
           AS local_time_text
FROM clocks
