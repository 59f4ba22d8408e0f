WITH periods AS (
    SELECT *, timezone('UTC', date_trunc(grain, utc)) AS period_start
    FROM (SELECT *, unnest(['hour', 'day', 'week', 'month']) AS grain FROM nominal_readings)
)
SELECT grain, period_start, if(grouping(p.device_id) = 1, 'fleet', 'device') AS scope,
       coalesce(p.device_id, '') AS device_id, count(*) AS readings, count(DISTINCT p.device_id) AS devices,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature
FROM periods p
GROUP BY grain, period_start, ROLLUP (p.device_id)
