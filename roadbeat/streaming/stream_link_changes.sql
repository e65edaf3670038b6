WITH readings AS (
    SELECT * FROM raw JOIN road_links USING (link) WHERE name IS NOT NULL AND event_time IS NOT NULL
    QUALIFY doc_id = max(doc_id) OVER (PARTITION BY name, event_time)
)
SELECT name, event_time, lag(event_time) OVER in_order AS previous_time,
    lag(link) OVER in_order AS from_link, link AS to_link,
    lag(to_node) OVER in_order = from_node AS connected
FROM readings WINDOW in_order AS (PARTITION BY name ORDER BY event_time)
QUALIFY from_link <> to_link AND date_diff('second', previous_time, event_time) < 120
