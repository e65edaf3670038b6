SELECT date_trunc('hour', stored_at) AS stored_hour, count(*) AS row_count,
    count(*) FILTER (delay > 60) AS late_rows,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_delay,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay, max(delay) AS max_delay
FROM (SELECT *, date_diff('second', event_time, date_trunc('second', stored_at)) AS delay FROM raw)
WHERE event_time IS NOT NULL GROUP BY 1
