SELECT request_id,
    CASE WHEN low.event_time IS NULL OR high.event_time IS NULL THEN 'invalid'
        WHEN count(doc_id) = 0 THEN 'empty' ELSE 'ok' END AS status,
    count(doc_id) AS rows_in_range,
    first(link ORDER BY vcount, doc_id) AS min_link, min(vcount) AS min_vcount,
    first(link ORDER BY vspeed DESC, doc_id) FILTER (NOT isnan(vspeed)) AS max_link,
    max(vspeed) FILTER (NOT isnan(vspeed)) AS max_vspeed
FROM report_requests
LEFT JOIN moments low ON low.time = start_time
LEFT JOIN moments high ON high.time = end_time
LEFT JOIN stats ON stats.event_time BETWEEN low.event_time AND high.event_time
GROUP BY request_id, low.event_time, high.event_time
