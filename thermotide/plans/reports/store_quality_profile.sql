SELECT CAST(timezone('UTC', reading_time) AS DATE) AS day, count(*) AS readings,
       count(DISTINCT device_id) AS devices, count(*) FILTER (temperature IS NULL) AS null_temperatures,
       count(*) FILTER (temperature < 0) AS below_range, count(*) FILTER (temperature > 130) AS above_range,
       count(*) FILTER (missing) AS missing_positions,
       count(*) FILTER (NOT missing AND NOT usable) AS bad_positions,
       count(*) FILTER (usable AND temperature BETWEEN 0 AND 130) AS clean_readings
FROM (
    SELECT *, latitude IS NULL OR longitude IS NULL AS missing,
           abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0) AS usable
    FROM sensor_readings)
GROUP BY ALL
