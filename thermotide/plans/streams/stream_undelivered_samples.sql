SELECT device_id, time_ms, max(temperature) AS temperature
FROM device_samples
ANTI JOIN (SELECT * FROM valid_messages WHERE abs(epoch_ms(msg_time) - time_ms) <= 60000) USING (device_id, time_ms)
WHERE device_id IS NOT NULL AND time_ms BETWEEN -62135596800000 AND 253402300799999
GROUP BY ALL
