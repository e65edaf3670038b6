WITH readings AS (
    SELECT * FROM raw
    WHERE name IS NOT NULL AND link IS NOT NULL AND event_time IS NOT NULL AND isfinite(speed)
        AND speed >= 0
    QUALIFY doc_id = max(doc_id) OVER (PARTITION BY name, event_time)
),
marked AS (
    SELECT *, coalesce(lag(speed) OVER in_order < 1 AND lag(link) OVER in_order = link
        AND date_diff('second', lag(event_time) OVER in_order, event_time) <= 30,
        false) AS continues
    FROM readings WINDOW in_order AS (PARTITION BY name ORDER BY event_time)
)
SELECT name, min(event_time) AS start_time, max(event_time) AS end_time, link, count(*) AS readings,
    first(position ORDER BY event_time) AS position
FROM (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY name ORDER BY event_time) AS stall
    FROM marked WHERE speed < 1
)
GROUP BY name, link, stall HAVING date_diff('second', start_time, end_time) >= 60
