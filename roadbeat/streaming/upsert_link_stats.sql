SELECT event_time, link, sum(vcount)::BIGINT AS vcount,
    sum(finite_speed * vcount) / sum(vcount) FILTER (finite_speed IS NOT NULL) AS vspeed,
    CASE WHEN bool_and(stored) THEN 'unchanged' WHEN bool_or(stored) THEN 'updated'
        ELSE 'inserted' END AS change
FROM (
    SELECT event_time, link, vcount, finite_speed, true AS stored FROM stats
    UNION ALL SELECT event_time, link, 1, finite_speed, false FROM positions
)
WHERE event_time IS NOT NULL AND link IS NOT NULL GROUP BY event_time, link
