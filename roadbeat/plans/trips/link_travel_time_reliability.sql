SELECT link, count(*) AS traversals, avg(seconds) AS mean_seconds,
    list(seconds ORDER BY seconds)[(count(*) * 50 + 99) // 100] AS p50_seconds,
    list(seconds ORDER BY seconds)[(count(*) * 95 + 99) // 100] AS p95_seconds,
    p95_seconds / (length / free_flow_speed) AS planning_index
FROM (SELECT link, exit_t - enter_t AS seconds FROM moves WHERE left_at = joined_at)
JOIN road_links USING (link)
GROUP BY link, length, free_flow_speed
