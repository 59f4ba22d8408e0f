WITH hourly AS (
    SELECT device_id, date_trunc('hour', utc) AS hour, sum(temperature) / count(*) AS mean
    FROM nominal_readings
    GROUP BY ALL
), spans AS (
    SELECT device_id, min(hour) AS first, max(hour) AS last FROM hourly GROUP BY device_id
), shifts AS (
    SELECT device_a, device_b, avg(a.mean - b.mean) AS shift
    FROM device_distances
    JOIN hourly a ON a.device_id = device_a
    JOIN hourly b ON b.device_id = device_b AND b.hour = a.hour
    WHERE distance_m <= 500
    GROUP BY device_a, device_b
    HAVING count(*) >= 24
)
SELECT device_a AS device_id, make_timestamptz(epoch_us(peer.hour)) AS hour_start, count(*) AS peers,
       avg(peer.mean + shift) AS estimated_temperature, max(peer.mean + shift) - min(peer.mean + shift) AS spread
FROM shifts
JOIN spans ON spans.device_id = device_a
JOIN hourly peer ON peer.device_id = device_b AND peer.hour BETWEEN first AND last
ANTI JOIN hourly own ON own.device_id = device_a AND own.hour = peer.hour
GROUP BY device_a, peer.hour
