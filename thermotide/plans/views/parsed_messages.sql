-- Every message with its payload as text and as JSON, and its envelope's fields unless it is corrupt.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS payload FROM sensor_messages
), documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM texts
), fields AS (
    SELECT *,
           document ->> '$.data.deviceId' AS device_id,
           TRY_CAST(document ->> '$.data.temperature' AS BIGINT) AS temperature,
           TRY_CAST(document ->> '$.data.location.latitude' AS DOUBLE) AS latitude,
           TRY_CAST(document ->> '$.data.location.longitude' AS DOUBLE) AS longitude,
           TRY_CAST(document ->> '$.data.time' AS BIGINT) AS time_ms,
           list_transform(
               json_type(document, ['$.data', '$.data.location', '$.data.temperature', '$.data.time',
                                    '$.data.location.latitude', '$.data.location.longitude']),
               lambda kind: replace(coalesce(kind, 'NULL'), 'UBIGINT', 'BIGINT')) AS kinds
    FROM documents
), checked AS (
    SELECT *,
           coalesce(octet_length(msg_value), 0) > 0 AND (
               json_type(document) = 'OBJECT'
               AND kinds[1] IN ('NULL', 'OBJECT') AND kinds[2] IN ('NULL', 'OBJECT')
               AND (kinds[3] = 'NULL' OR kinds[3] = 'BIGINT' AND temperature IS NOT NULL)
               AND (kinds[4] = 'NULL' OR kinds[4] = 'BIGINT' AND time_ms IS NOT NULL)
               AND kinds[5] IN ('NULL', 'BIGINT', 'DOUBLE') AND kinds[6] IN ('NULL', 'BIGINT', 'DOUBLE')
           ) IS NOT TRUE AS is_corrupt
    FROM fields
)
SELECT * EXCLUDE (kinds) REPLACE (
           if(is_corrupt, NULL, device_id) AS device_id, if(is_corrupt, NULL, temperature) AS temperature,
           if(is_corrupt, NULL, latitude) AS latitude, if(is_corrupt, NULL, longitude) AS longitude,
           if(is_corrupt, NULL, time_ms) AS time_ms)
FROM checked
