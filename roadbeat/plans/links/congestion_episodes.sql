WITH marked AS (
    SELECT *, speed < free_flow_speed / 2 AS slow,
        coalesce(lag(speed) OVER in_order < free_flow_speed / 2
            AND date_diff('second', lag(event_time) OVER in_order, event_time) <= 15,
            false) AS continues
    FROM observations JOIN road_links USING (link)
    WINDOW in_order AS (PARTITION BY link ORDER BY event_time)
)
SELECT link, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS observations,
    max(vcount) AS peak_vcount, sum(speed * vcount) / sum(vcount) AS mean_speed
FROM (
    SELECT *,
        count(*) FILTER (NOT continues) OVER (PARTITION BY link ORDER BY event_time) AS episode
    FROM marked WHERE slow
)
GROUP BY link, episode HAVING date_diff('second', start_time, end_time) >= 60
