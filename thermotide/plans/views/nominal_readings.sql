-- The readings with a plausible temperature, with their time on the UTC clock.
SELECT *, make_timestamp(epoch_us(reading_time)) AS utc
FROM sensor_readings
WHERE temperature BETWEEN 0 AND 130
