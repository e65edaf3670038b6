SELECT msg_partition, msg_offset,
    CASE coalesce(json_type(content), 'INVALID')
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'DOUBLE' THEN 'number' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
        ELSE lower(coalesce(json_type(content), 'INVALID'))
    END AS json_type,
    len(list_distinct(json_keys(object)))::INTEGER AS field_count,
    content,
    count(*) OVER () AS total_messages
FROM messages
