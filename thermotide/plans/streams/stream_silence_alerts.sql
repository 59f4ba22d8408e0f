SELECT device_id, msg_time AS last_heard_at, msg_time + INTERVAL 3 HOURS AS alert_at,
       lead(msg_time) OVER (PARTITION BY device_id ORDER BY msg_time) AS back_at
FROM (SELECT DISTINCT device_id, msg_time FROM valid_messages)
QUALIFY coalesce(back_at, (SELECT max(msg_time) FROM sensor_messages)) > alert_at
