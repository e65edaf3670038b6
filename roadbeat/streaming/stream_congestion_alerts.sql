SELECT link, date_trunc('minute', event_time) AS minute_start, count(*) AS readings,
    avg(finite_speed) AS mean_speed, mean_speed / free_flow_speed AS speed_ratio
FROM positions JOIN road_links USING (link) WHERE event_time IS NOT NULL AND finite_speed >= 0
GROUP BY link, minute_start, free_flow_speed
HAVING readings >= 5 AND mean_speed < free_flow_speed / 2
