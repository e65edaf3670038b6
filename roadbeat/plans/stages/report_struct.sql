SELECT first({link: link, vcount: vcount} ORDER BY vcount, doc_id) AS min_vcount_edge,
    first({link: link, vspeed: vspeed} ORDER BY vspeed DESC, doc_id)
        FILTER (NOT isnan(vspeed)) AS max_vspeed_edge
FROM stats WHERE event_time BETWEEN '2024-01-01 00:00:00' AND '2024-06-28 23:59:59'
