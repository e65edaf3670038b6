SELECT time_bucket(INTERVAL 5 MINUTES, event_time) AS window_start, count(*) AS group_count,
    first(link ORDER BY vcount, event_time, link) AS min_link, min(vcount) AS min_vcount,
    first(link ORDER BY vspeed DESC, event_time, link) FILTER (vspeed IS NOT NULL) AS max_link,
    max(vspeed) AS max_vspeed
FROM (
    SELECT event_time, link, count(*) AS vcount, avg(finite_speed) AS vspeed FROM positions
    WHERE event_time IS NOT NULL AND link IS NOT NULL GROUP BY event_time, link
)
GROUP BY 1
