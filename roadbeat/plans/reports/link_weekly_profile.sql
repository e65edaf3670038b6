SELECT link, isodow(event_time)::INTEGER AS weekday, hour(event_time)::INTEGER AS event_hour,
    count(DISTINCT event_time::DATE) AS days,
    sum(vcount) / count(DISTINCT event_time) AS mean_vcount,
    max(at_once)::BIGINT AS peak_vcount,
    sum(finite_speed * vcount) / sum(vcount) FILTER (finite_speed IS NOT NULL) AS mean_speed
FROM (SELECT *, sum(vcount) OVER (PARTITION BY link, event_time) AS at_once FROM stats)
WHERE event_time IS NOT NULL AND link IS NOT NULL GROUP BY 1, 2, 3
