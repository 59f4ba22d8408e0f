SELECT * FROM resolved_readings
