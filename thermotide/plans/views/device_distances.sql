-- The distance between each two devices whose latitudes are within about five kilometres.
SELECT a.device_id AS device_a, b.device_id AS device_b,
       2 * 6371000 * asin(sqrt(least(1,
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
FROM device_positions a
JOIN device_positions b
  ON b.latitude BETWEEN a.latitude - 0.05 AND a.latitude + 0.05 AND a.device_id != b.device_id
