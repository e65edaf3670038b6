WITH rows AS (
    SELECT *, count(*) OVER (PARTITION BY name, t) > 1 AS conflict,
        coalesce(length IS NOT NULL AND isfinite(x) AND (x < 0 OR x > length), false) AS off_link
    FROM (SELECT DISTINCT * FROM departed) LEFT JOIN road_links USING (link)
),
steps AS (
    SELECT *, lag(link) OVER in_order AS earlier_link, lag(x) OVER in_order AS earlier_x,
        lag(to_node) OVER in_order AS earlier_end
    FROM rows WHERE length IS NOT NULL AND NOT conflict AND NOT off_link
    WINDOW in_order AS (PARTITION BY name ORDER BY t)
)
SELECT name, t, 'conflict' AS fault FROM rows WHERE conflict
UNION SELECT name, t, 'unknown_link' FROM rows WHERE length IS NULL
UNION SELECT name, t, 'off_link' FROM rows WHERE off_link
UNION SELECT name, t, 'bad_speed' FROM rows
    WHERE v IS NULL OR NOT isfinite(v) OR v < 0 OR v > 2 * free_flow_speed
UNION SELECT name, t, 'backwards' FROM steps
    WHERE link = earlier_link AND isfinite(x) AND isfinite(earlier_x) AND x < earlier_x
UNION SELECT name, t, 'jump' FROM steps WHERE link <> earlier_link AND from_node <> earlier_end
