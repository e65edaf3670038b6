SELECT event_time::DATE AS event_date, count(*) AS row_count,
    first(link ORDER BY vcount, doc_id) AS min_link,
    first(event_time ORDER BY vcount, doc_id) AS min_time, min(vcount) AS min_vcount,
    first(link ORDER BY vspeed DESC, doc_id) FILTER (NOT isnan(vspeed)) AS max_link,
    first(event_time ORDER BY vspeed DESC, doc_id) FILTER (NOT isnan(vspeed)) AS max_time,
    max(vspeed) FILTER (NOT isnan(vspeed)) AS max_vspeed
FROM stats WHERE event_time IS NOT NULL GROUP BY 1
