SELECT doc_id, event_time, link, vspeed FROM stats
WHERE event_time BETWEEN '2024-01-01 00:00:00' AND '2024-06-28 23:59:59' AND NOT isnan(vspeed)
ORDER BY vspeed DESC, doc_id LIMIT 1
