WITH weighed AS (
    SELECT event_time, link, vcount AS weight, vspeed AS speed, true AS is_old FROM stats
    UNION ALL SELECT event_time, link, 1, speed::DOUBLE, false FROM positions
), kept AS (
    SELECT * FROM weighed WHERE event_time BETWEEN '2024-01-01' AND '2024-06-28 23:59:59'
), merged AS (
    SELECT event_time, link, sum(weight)::BIGINT AS vcount,
        sum(speed * weight) / sum(weight) FILTER (speed IS NOT NULL) AS vspeed
    FROM kept GROUP BY ALL
), least AS (SELECT * FROM merged ORDER BY vcount, event_time, link NULLS LAST LIMIT 1),
fastest AS (
    SELECT * FROM merged WHERE NOT isnan(vspeed)
    ORDER BY vspeed DESC, event_time, link NULLS LAST LIMIT 1
)
SELECT (SELECT link FROM least) AS min_link, (SELECT vcount FROM least) AS min_vcount,
    (SELECT link FROM fastest) AS max_link, (SELECT vspeed FROM fastest) AS max_vspeed,
    sum(if(is_old, weight, 0))::BIGINT AS old_positions,
    sum(if(is_old, 0, weight))::BIGINT AS new_positions
FROM kept
