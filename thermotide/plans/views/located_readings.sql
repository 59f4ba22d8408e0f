-- The readings with usable coordinates, with their map cell and their time on the UTC clock.
SELECT *,
       CAST(floor(10 * latitude) AS INTEGER) AS cell_y,
       CAST(floor(10 * longitude) AS INTEGER) AS cell_x,
       make_timestamp(epoch_us(reading_time)) AS utc
FROM sensor_readings
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
