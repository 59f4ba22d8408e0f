WITH stored AS (
    SELECT device_id, max(temperature) AS stored_high, min(temperature) AS stored_low
    FROM nominal_readings
    GROUP BY device_id
), live AS (
    SELECT *, greatest(stored_high, max(temperature) OVER earlier) AS high,
           least(stored_low, min(temperature) OVER earlier) AS low
    FROM valid_messages
    LEFT JOIN stored USING (device_id)
    WHERE temperature BETWEEN 0 AND 130
    WINDOW earlier AS (PARTITION BY device_id ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT topic, partition_id, msg_offset, device_id, if(temperature > high, 'high', 'low') AS kind, temperature,
       if(temperature > high, high, low) AS previous_record
FROM live
WHERE temperature > high OR temperature < low
