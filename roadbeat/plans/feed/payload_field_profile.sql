SELECT entry.key AS field,
    CASE WHEN entry.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        WHEN entry.type = 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS json_type,
    count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
    entry.key IN (
        'name', 'origin', 'destination', 'time', 'link', 'position', 'spacing', 'speed'
    ) AS declared
FROM messages, json_each(messages.object) AS entry
GROUP BY ALL
