SELECT event_time, link, sum(vcount)::BIGINT AS vcount,
    sum(finite_speed * vcount) / sum(vcount) FILTER (finite_speed IS NOT NULL) AS vspeed,
    coalesce(sum(vcount) FILTER (finite_speed IS NOT NULL), 0)::BIGINT AS speed_weight,
    count(*) AS row_count
FROM stats GROUP BY event_time, link
