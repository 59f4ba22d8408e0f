WITH RECURSIVE hot AS (
    SELECT date_trunc('hour', utc) AS hour_start, cell_y, cell_x, max(temperature) AS peak,
           row_number() OVER (ORDER BY hour_start, cell_y, cell_x) AS id
    FROM located_readings
    WHERE temperature BETWEEN 0 AND 130
    GROUP BY hour_start, cell_y, cell_x
    HAVING sum(temperature) > 90 * count(*)
), touches AS (
    SELECT a.id AS here, b.id AS there
    FROM hot a
    JOIN hot b
      ON b.hour_start BETWEEN a.hour_start - INTERVAL 1 HOUR AND a.hour_start + INTERVAL 1 HOUR
         AND abs(a.cell_y - b.cell_y) <= 1
         AND (abs(a.cell_x - b.cell_x) <= 1 OR list_sort([a.cell_x, b.cell_x]) = [-1800, 1799])
), reachable AS (
    SELECT id, id AS origin FROM hot
    UNION
    SELECT there, origin FROM reachable JOIN touches ON here = id AND origin < there
)
SELECT timezone('UTC', min(hour_start)) AS first_hour, arg_min(cell_y, id) AS cell_y, arg_min(cell_x, id) AS cell_x,
       timezone('UTC', max(hour_start)) AS last_hour, count(*) AS cell_hours,
       count(DISTINCT (hot.cell_y, hot.cell_x)) AS cells, max(peak) AS peak_temperature
FROM hot
JOIN (SELECT id, min(origin) AS event FROM reachable GROUP BY id) USING (id)
GROUP BY event
