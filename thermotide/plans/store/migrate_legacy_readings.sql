WITH parts AS (
    SELECT *, TRY_CAST(time_text[1:19] AS TIMESTAMP) AS wall,
           coalesce(TRY_CAST(time_text[21:22] AS INTEGER) * 60 + TRY_CAST(time_text[24:25] AS INTEGER), 0)
               * if(time_text[20] = '-', -1, 1) AS minutes_ahead
    FROM legacy_readings
), typed AS (
    SELECT device_id, time_text, TRY_CAST(temperature AS INTEGER) AS fitted,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)')
                     AND strftime(wall, '%Y-%m-%d %H:%M:%S') = time_text[1:19]
                     AND year(wall) >= 1 AND abs(minutes_ahead) <= 18 * 60
                THEN make_timestamptz(epoch_us(wall - to_minutes(minutes_ahead))) END AS reading_time,
           CASE WHEN reading_time IS NULL THEN 'bad_time'
                WHEN temperature IS NOT NULL AND fitted IS NULL THEN 'bad_temperature' END AS fault
    FROM parts
)
SELECT t.device_id, time_text, t.reading_time, fitted AS temperature,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN time_text < max(time_text) OVER (PARTITION BY t.device_id, t.reading_time, fault)
                THEN 'superseded'
            WHEN s.device_id IS NOT NULL THEN 'already_stored'
            ELSE 'inserted' END AS outcome
FROM typed t
LEFT JOIN sensor_readings s ON s.device_id = t.device_id AND s.reading_time = t.reading_time
