SELECT r.device_id, r.reading_time, r.temperature, b.reading_time AS before_time, a.reading_time AS after_time,
       CASE WHEN epoch(after_time) - epoch(before_time) <= 14400
            THEN b.temperature + (a.temperature - b.temperature)
                 * (epoch(r.reading_time) - epoch(before_time)) / (epoch(after_time) - epoch(before_time))
       END AS filled_temperature
FROM sensor_readings r
ASOF LEFT JOIN nominal_readings b ON b.device_id = r.device_id AND r.reading_time > b.reading_time
ASOF LEFT JOIN nominal_readings a ON a.device_id = r.device_id AND r.reading_time < a.reading_time
WHERE (r.temperature BETWEEN 0 AND 130) IS NOT TRUE
