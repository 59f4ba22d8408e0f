WITH holds AS (
    SELECT device_id, temperature, utc AS since,
           least(lead(utc) OVER (PARTITION BY device_id ORDER BY utc), utc + INTERVAL 1 HOUR) AS until
    FROM nominal_readings
), parts AS (
    SELECT *, date_diff('second', greatest(since, day), least(until, day + 1)) AS held
    FROM (SELECT *, CAST(since AS DATE) + unnest([0, 1]) AS day FROM holds)
)
SELECT device_id, day, CAST(sum(held) AS BIGINT) AS covered_seconds,
       sum(held * temperature) / sum(held) AS mean_temperature,
       CAST(sum(if(temperature > 100, held, 0)) AS BIGINT) AS hot_seconds
FROM parts
WHERE held > 0
GROUP BY ALL
