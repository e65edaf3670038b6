SELECT
    ['hour', 'day', 'link', 'total'][1 + bit_count(grouping(link, event_date, event_hour))]
        AS level,
    link, event_date, event_hour, sum(vcount)::BIGINT AS positions,
    sum(finite_speed * vcount) / sum(vcount) FILTER (finite_speed IS NOT NULL) AS mean_speed,
    count(DISTINCT event_time) AS observed_times
FROM (SELECT *, event_time::DATE AS event_date, hour(event_time)::INTEGER AS event_hour FROM stats)
WHERE event_time IS NOT NULL AND link IS NOT NULL
GROUP BY ROLLUP (link, event_date, event_hour) HAVING count(*) > 0
