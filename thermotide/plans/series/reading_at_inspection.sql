SELECT inspection_id, reading_time, temperature, CAST(temperature AS BIGINT) - probe_temperature AS probe_error
FROM device_inspections i
LEFT JOIN sensor_readings r
  ON r.device_id = i.device_id AND temperature IS NOT NULL
     AND epoch_us(inspected_at) - epoch_us(reading_time) BETWEEN 0 AND 3600000000
QUALIFY row_number() OVER (PARTITION BY inspection_id ORDER BY reading_time DESC) = 1
