WITH ranked AS (
    SELECT CAST(utc AS DATE) AS day, device_id, max(temperature) AS max_temperature,
           CAST(row_number() OVER (PARTITION BY day ORDER BY max(temperature) DESC, device_id) AS INTEGER) AS place
    FROM nominal_readings
    GROUP BY day, device_id
)
SELECT today.day, today.place, today.device_id, today.max_temperature, yesterday.place AS previous_place
FROM ranked today
LEFT JOIN ranked yesterday ON yesterday.device_id = today.device_id AND yesterday.day = today.day - 1
WHERE today.place <= 10
