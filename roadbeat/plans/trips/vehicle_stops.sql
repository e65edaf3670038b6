WITH readings AS (
    SELECT * FROM (
        SELECT DISTINCT name, t, link, v FROM departed
        WHERE link IS NOT NULL AND isfinite(v) AND v >= 0
    )
    QUALIFY count(*) OVER (PARTITION BY name, t) = 1
),
marked AS (
    SELECT *, coalesce(lag(v) OVER in_order < 1 AND lag(link) OVER in_order = link
        AND t - lag(t) OVER in_order <= 10, false) AS continues
    FROM readings WINDOW in_order AS (PARTITION BY name ORDER BY t)
)
SELECT name, stop_no::INTEGER AS stop_no, link, min(t) AS start_t, max(t) AS end_t,
    count(*) AS readings, max(t) - min(t) AS stop_seconds
FROM (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY name ORDER BY t) AS stop_no
    FROM marked WHERE v < 1
)
GROUP BY name, stop_no, link
