SELECT doc_id, event_time, link, vcount FROM stats
WHERE event_time BETWEEN '2024-01-01 00:00:00' AND '2024-06-28 23:59:59'
ORDER BY vcount, doc_id LIMIT 1
