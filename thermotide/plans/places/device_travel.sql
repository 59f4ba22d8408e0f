WITH moves AS (
    SELECT *, lag(latitude) OVER track AS from_latitude, lag(longitude) OVER track AS from_longitude,
           date_diff('second', lag(utc) OVER track, utc) AS elapsed
    FROM located_readings
    WINDOW track AS (PARTITION BY device_id ORDER BY reading_time)
), legs AS (
    SELECT *, 2 * 6371000 * asin(sqrt(least(1,
                  pow(sin(radians(latitude - from_latitude) / 2), 2)
                  + cos(radians(from_latitude)) * cos(radians(latitude))
                    * pow(sin(radians(longitude - from_longitude) / 2), 2)))) AS metres,
           metres / elapsed AS speed
    FROM moves
    WHERE latitude != from_latitude OR longitude != from_longitude
)
SELECT device_id, CAST(utc AS DATE) AS day, count(*) AS legs, count(*) FILTER (speed > 100) AS jumps,
       coalesce(sum(metres) FILTER (speed <= 100), 0) AS distance_m, max(speed) FILTER (speed <= 100) AS max_speed
FROM legs
GROUP BY ALL
