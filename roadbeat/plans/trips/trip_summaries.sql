WITH rows AS (
    SELECT *, link IS DISTINCT FROM 'waiting_at_origin_node' AS moving
    FROM (SELECT DISTINCT * FROM trajectories)
),
used AS (
    SELECT name, count(*) AS links_used, sum(length) AS route_length
    FROM (SELECT DISTINCT name, link FROM trajectories) JOIN road_links USING (link) GROUP BY name
)
SELECT name, min(orig) AS orig, min(dest) AS dest, min(t) AS first_t,
    min(t) FILTER (moving) AS depart_t, depart_t - first_t AS wait_seconds,
    max(t) FILTER (moving) - depart_t AS travel_seconds,
    coalesce(min(links_used), 0) AS links_used, coalesce(min(route_length), 0) AS route_length,
    avg(v) FILTER (moving AND isfinite(v) AND v >= 0) AS mean_speed
FROM rows LEFT JOIN used USING (name) GROUP BY name
