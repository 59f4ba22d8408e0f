-- The recurrence itself, started at most 200 readings back, where a start's weight is below 1e-19.
SELECT device_id, reading_time, temperature,
       list_reduce(recent, lambda mean, value: 0.2 * value + 0.8 * mean) AS smoothed_temperature
FROM (
    SELECT *, list(CAST(temperature AS DOUBLE))
                  OVER (PARTITION BY device_id ORDER BY reading_time ROWS 200 PRECEDING) AS recent
    FROM nominal_readings)
