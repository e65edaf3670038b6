WITH congested AS (
    SELECT link, from_node, to_node, date_trunc('minute', event_time) AS minute_start,
        5 * sum(vcount * (1 - vspeed / free_flow_speed)) AS lost
    FROM road_stats GROUP BY link, from_node, to_node, minute_start, free_flow_speed
    HAVING sum(vspeed * vcount) / sum(vcount) < free_flow_speed / 2
),
judged AS (
    SELECT *, NOT EXISTS (
        FROM congested onward
        WHERE onward.minute_start = here.minute_start AND onward.from_node = here.to_node
            AND onward.to_node <> here.from_node
    ) AS is_head
    FROM congested here
)
SELECT link, count(*) AS congested_minutes, count(*) FILTER (is_head) AS head_minutes,
    sum(lost) FILTER (is_head) AS lost_seconds
FROM judged GROUP BY link HAVING head_minutes > 0
