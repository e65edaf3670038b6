WITH merged AS (
    SELECT event_time, link, sum(vcount)::BIGINT AS vcount,
        sum(finite_speed * vcount) / sum(vcount) FILTER (finite_speed IS NOT NULL) AS vspeed
    FROM stats WHERE event_time BETWEEN '2024-01-31 23:45:00' AND '2024-02-01 00:15:00'
    GROUP BY event_time, link
)
SELECT first(link ORDER BY vcount, event_time, link NULLS LAST) AS min_link,
    first(event_time ORDER BY vcount, event_time) AS min_time, min(vcount) AS min_vcount,
    first(link ORDER BY vspeed DESC, event_time, link NULLS LAST)
        FILTER (vspeed IS NOT NULL) AS max_link,
    first(event_time ORDER BY vspeed DESC, event_time) FILTER (vspeed IS NOT NULL) AS max_time,
    max(vspeed) AS max_vspeed, count(*) AS groups_in_range
FROM merged
