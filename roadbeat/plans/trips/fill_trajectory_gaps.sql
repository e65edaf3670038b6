WITH readings AS (
    SELECT * FROM (
        SELECT DISTINCT name, t, link, x FROM departed WHERE link IS NOT NULL AND isfinite(x)
    )
    QUALIFY count(*) OVER (PARTITION BY name, t) = 1
),
gaps AS (
    SELECT *, lead(t) OVER in_order AS next_t, lead(x) OVER in_order AS next_x FROM readings
    WINDOW in_order AS (PARTITION BY name ORDER BY t)
    QUALIFY lead(link) OVER in_order = link AND next_t - t <= 60
)
SELECT name, t, link, x, false AS filled FROM readings WHERE t % 5 = 0
UNION ALL
SELECT name, tick, link, x + (next_x - x) * (tick - t) / (next_t - t), true
FROM (SELECT *, unnest(range(t + 1, next_t)) AS tick FROM gaps) WHERE tick % 5 = 0
