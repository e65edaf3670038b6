SELECT doc_id, time, link, vcount, vspeed FROM link_stats
WHERE time BETWEEN '01/01/2024 00:00:00' AND '28/06/2024 23:59:59'
