SELECT event_time::DATE AS event_date, count(*) AS raw_rows, count(*) AS counted_rows
FROM positions GROUP BY 1
