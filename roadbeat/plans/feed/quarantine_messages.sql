SELECT * FROM (
    SELECT msg_partition, msg_offset, CASE
        WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
        WHEN object IS NULL THEN 'malformed'
        WHEN list_has_any(
            json_type(object, ['$.position', '$.spacing', '$.speed']),
            ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT']
        ) THEN 'wrong_type'
        WHEN '' IN (coalesce(name, ''), coalesce(time, ''), coalesce(link, '')) THEN 'missing_field'
        WHEN event_time IS NULL THEN 'bad_time'
    END AS reason, octet_length(value)::INTEGER AS payload_bytes
    FROM positions
)
WHERE reason IS NOT NULL
