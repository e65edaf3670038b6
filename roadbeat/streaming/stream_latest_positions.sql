SELECT name, event_time, doc_id, link, position, speed,
    min(event_time) OVER (PARTITION BY name) AS first_time,
    count(*) OVER (PARTITION BY name) AS updates
FROM raw WHERE name IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY event_time DESC, doc_id DESC) = 1
