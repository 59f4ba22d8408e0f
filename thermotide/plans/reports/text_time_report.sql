WITH dated AS (
    SELECT *,
           CASE WHEN regexp_matches(time_text, '^\d{4}-\d\d-\d\d([ T]|$)') AND time_text NOT LIKE '0000%'
                THEN TRY_CAST(time_text[:10] AS DATE) END AS day
    FROM legacy_readings
)
SELECT device_id, max(temperature) AS max_temperature, min(temperature) AS min_temperature,
       count(temperature) AS temperature_count,
       count(*) FILTER (day = DATE '2018-06-05') AS day_readings,
       max(temperature) FILTER (day = DATE '2018-06-05') AS day_max_temperature,
       min(temperature) FILTER (day = DATE '2018-06-05') AS day_min_temperature,
       count(*) FILTER (day IS NULL) AS undated_readings
FROM dated
GROUP BY device_id
