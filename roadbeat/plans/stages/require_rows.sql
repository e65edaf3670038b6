SELECT count(*) AS rows_in_range FROM stats
WHERE event_time BETWEEN '2024-01-01 00:00:00' AND '2024-06-28 23:59:59'
