SELECT device_a AS device_id,
       CAST(row_number() OVER (PARTITION BY device_a ORDER BY round(distance_m, 2), device_b) AS INTEGER) AS place,
       device_b AS neighbour_id, distance_m
FROM device_distances
WHERE distance_m <= 2000
QUALIFY place <= 3
