-- Every message with its reason for rejection, null if it is valid.
SELECT *,
       CASE WHEN is_corrupt THEN 'corrupt'
            WHEN coalesce(device_id, '') = '' OR time_ms IS NULL THEN 'key_missing'
            WHEN temperature NOT BETWEEN -2147483648 AND 2147483647
                 OR time_ms NOT BETWEEN -62135596800000 AND 253402300799999 THEN 'out_of_range'
       END AS reason
FROM parsed_messages
