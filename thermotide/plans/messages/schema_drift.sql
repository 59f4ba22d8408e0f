WITH RECURSIVE fields AS (
    SELECT topic, partition_id, msg_offset, msg_time, CAST([] AS VARCHAR[]) AS path, json(document) AS value
    FROM parsed_messages
    UNION ALL
    SELECT topic, partition_id, msg_offset, msg_time,
           list_append(path, unnest(json_keys(value))), unnest(json_extract(value, '$.*'))
    FROM fields
    WHERE json_type(value) = 'OBJECT'
), daily AS (
    SELECT topic, CAST(timezone('UTC', msg_time) AS DATE) AS day, array_to_string(path, '.') AS field_path,
           CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN json_type(value) = 'VARCHAR' THEN 'string'
                ELSE lower(coalesce(json_type(value), 'null')) END AS json_type,
           count(DISTINCT (partition_id, msg_offset)) AS messages, min(msg_time) AS first_seen_at
    FROM fields
    WHERE len(path) > 0
    GROUP BY ALL
)
SELECT *, day = min(day) OVER (PARTITION BY topic, field_path, json_type) AS is_new FROM daily
