WITH steps AS (
    SELECT device_id, lag(reading_time) OVER (PARTITION BY device_id ORDER BY reading_time) AS gap_start,
           reading_time AS gap_end, (epoch_ms(gap_end) - epoch_ms(gap_start)) // 1000 AS gap_seconds
    FROM sensor_readings
    QUALIFY gap_start IS NOT NULL
), usual AS (
    SELECT device_id, gap_seconds AS usual_interval
    FROM steps
    GROUP BY device_id, gap_seconds
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY count(*) DESC, gap_seconds) = 1
)
SELECT *, gap_seconds // usual_interval - 1 AS missed_readings
FROM steps
JOIN usual USING (device_id)
WHERE gap_seconds > 3 * usual_interval
