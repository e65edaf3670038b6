SELECT * REPLACE (
    strftime(TIMESTAMP '2024-01-31 23:30:00' + to_seconds(time), '%d/%m/%Y %H:%M:%S') AS time
)
FROM renamed
WHERE renamed.time IN (SELECT * FROM range(0, 3600, 5))
    AND link IS DISTINCT FROM 'waiting_at_origin_node'
