SELECT * FROM sensor_messages WHERE topic IN ('readings-main', 'readings-edge')
