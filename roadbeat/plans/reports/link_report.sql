WITH kept AS (
    SELECT * FROM stats WHERE event_time BETWEEN '2024-01-01 00:00:00' AND '2024-06-28 23:59:59'
)
SELECT first(link ORDER BY vcount, doc_id) AS min_link, min(vcount) AS min_vcount,
    first(link ORDER BY vspeed DESC, doc_id) FILTER (NOT isnan(vspeed)) AS max_link,
    max(vspeed) FILTER (NOT isnan(vspeed)) AS max_vspeed, count(*) AS rows_in_range
FROM kept
