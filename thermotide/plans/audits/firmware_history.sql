WITH owned AS (
    SELECT if(reason IS NULL, device_id, try(decode(msg_key))) AS owner, msg_time, reason,
           CASE WHEN reason IS NULL AND json_type(document, '$.v') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(document ->> '$.v' AS BIGINT) END AS release,
           row_number() OVER (ORDER BY msg_time, topic, partition_id, msg_offset) AS arrival
    FROM checked_messages
), running AS (
    SELECT *, last_value(release IGNORE NULLS) OVER (PARTITION BY owner ORDER BY arrival) AS firmware
    FROM owned
    WHERE owner != ''
), marked AS (
    SELECT *, row_number() OVER own = 1 OR firmware IS DISTINCT FROM lag(firmware) OVER own AS begins
    FROM running
    WINDOW own AS (PARTITION BY owner ORDER BY arrival)
), numbered AS (
    SELECT *, CAST(count(*) FILTER (begins) OVER (PARTITION BY owner ORDER BY arrival) AS INTEGER) AS stretch FROM marked
)
SELECT owner AS device_id, stretch, firmware, min(msg_time) AS started_at,
       lead(min(msg_time)) OVER (PARTITION BY owner ORDER BY stretch) AS ended_at,
       count(*) AS messages, count(reason) AS rejected
FROM numbered
GROUP BY owner, stretch, firmware
