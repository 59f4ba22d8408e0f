SELECT device_id, reading_time, count(*) AS messages,
       CASE WHEN count(DISTINCT time_ms) > 1 THEN 'burst'
            WHEN count(DISTINCT (temperature, latitude, longitude)) > 1 THEN 'correction'
            ELSE 'retry' END AS kind,
       arg_max_null(temperature, arrival) AS kept_temperature,
       max(temperature) AS max_temperature, min(temperature) AS min_temperature
FROM valid_messages
GROUP BY device_id, reading_time
HAVING count(*) > 1
