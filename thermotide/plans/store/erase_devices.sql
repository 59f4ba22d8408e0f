WITH erased AS (
    SELECT DISTINCT device_id
    FROM device_inspections
    WHERE faulty AND device_id != '' AND CAST(make_timestamp(epoch_us(inspected_at)) AS DATE) = DATE '2018-06-05'
), named AS (
    SELECT *, regexp_extract(decode(msg_value, 'replace'), '"deviceId"\s*:\s*("(?:[^"\\]|\\.)*")', 1) AS name
    FROM checked_messages
), owners AS (
    SELECT device_id, 'sensor_readings' AS table_name FROM sensor_readings
    UNION ALL SELECT device_id, 'reading_writes' FROM reading_writes
    UNION ALL SELECT device_id, 'legacy_readings' FROM legacy_readings
    UNION ALL SELECT CASE WHEN reason IS NULL THEN device_id
                          WHEN octet_length(msg_key) > 0 THEN try(decode(msg_key))
                          WHEN json_valid(name) THEN name ->> '$' END, 'sensor_messages' FROM named
), receipt AS (
    SELECT device_id, unnest(['sensor_readings', 'reading_writes', 'legacy_readings', 'sensor_messages']) AS table_name
    FROM erased
), removed AS (
    SELECT device_id, table_name, count(*) AS removed_rows FROM owners GROUP BY ALL
), remaining AS (
    SELECT table_name, count(*) AS table_rows_left FROM owners ANTI JOIN erased USING (device_id) GROUP BY ALL
)
SELECT device_id, table_name, coalesce(removed_rows, 0) AS removed_rows, coalesce(table_rows_left, 0) AS table_rows_left
FROM receipt
LEFT JOIN removed USING (device_id, table_name)
LEFT JOIN remaining USING (table_name)
