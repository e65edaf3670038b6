SELECT event_time, link, vcount, vspeed, false AS rebuilt FROM stats
WHERE event_time IS NULL OR event_time::DATE NOT BETWEEN '2024-01-31' AND '2024-02-01'
UNION ALL
SELECT event_time, link, count(*), avg(speed) FILTER (isfinite(speed)), true FROM raw
WHERE event_time::DATE BETWEEN '2024-01-31' AND '2024-02-01' GROUP BY event_time, link
