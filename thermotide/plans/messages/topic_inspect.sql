WITH RECURSIVE fields AS (
    SELECT CAST([] AS VARCHAR[]) AS path,
           unnest(if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), [json(document)])) AS value
    FROM parsed_messages
    UNION ALL
    SELECT list_append(path, unnest(json_keys(value))), unnest(json_extract(value, '$.*'))
    FROM fields
    WHERE json_type(value) = 'OBJECT'
), typed AS (
    SELECT path, count(kind) AS value_count,
           CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
                WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
                WHEN bool_and(kind = 'OBJECT') THEN 'struct'
                WHEN bool_and(kind = 'ARRAY') THEN 'array'
                ELSE 'string' END AS field_type
    FROM (SELECT path, nullif(json_type(value), 'NULL') AS kind FROM fields WHERE len(path) > 0)
    GROUP BY path
)
SELECT array_to_string(path, '.') AS field_path, field_type, value_count,
       CASE WHEN field_path IN ('data', 'data.location') THEN 'struct'
            WHEN field_path = 'data.deviceId' THEN 'string'
            WHEN field_path IN ('data.temperature', 'data.time') THEN 'bigint'
            WHEN field_path IN ('data.location.latitude', 'data.location.longitude') THEN 'double'
       END AS declared_type
FROM typed field
WHERE NOT EXISTS (
    SELECT 1 FROM typed above
    WHERE above.field_type != 'struct' AND len(above.path) < len(field.path)
      AND above.path = field.path[1:len(above.path)])
