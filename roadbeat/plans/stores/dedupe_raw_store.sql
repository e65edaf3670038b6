SELECT name, event_time, doc_id, origin, destination, link, position, spacing, speed,
    count(*) OVER same AS copies
FROM raw WHERE name IS NOT NULL AND event_time IS NOT NULL
WINDOW same AS (PARTITION BY name, event_time)
QUALIFY doc_id = max(doc_id) OVER same
