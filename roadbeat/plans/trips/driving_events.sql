WITH readings AS (
    SELECT * FROM (
        SELECT DISTINCT name, t, link, s, v, free_flow_speed
        FROM trajectories JOIN road_links USING (link)
        WHERE isfinite(v) AND v >= 0
    )
    QUALIFY count(*) OVER (PARTITION BY name, t) = 1
)
SELECT name, count(*) AS readings, count(*) FILTER (v > free_flow_speed) AS speeding,
    max(v / free_flow_speed) AS max_speed_ratio,
    count(*) FILTER (t - earlier_t <= 5 AND earlier_v >= 10 AND v < earlier_v / 2) AS hard_brakes,
    count(*) FILTER (isfinite(s) AND s >= 0 AND s < 2 * v) AS close_following
FROM (
    SELECT *, lag(t) OVER in_order AS earlier_t, lag(v) OVER in_order AS earlier_v
    FROM readings WINDOW in_order AS (PARTITION BY name ORDER BY t)
)
GROUP BY name
