SELECT first(link ORDER BY vcount, doc_id) AS min_link, min(vcount) AS min_vcount,
    first(link ORDER BY vspeed DESC, doc_id) FILTER (NOT isnan(vspeed)) AS max_link,
    max(vspeed) FILTER (NOT isnan(vspeed)) AS max_vspeed, count(*) AS rows_in_range
FROM link_stats WHERE time BETWEEN '01/01/2024 00:00:00' AND '28/06/2024 23:59:59'
