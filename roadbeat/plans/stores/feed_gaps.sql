SELECT lag(event_time) OVER in_order AS gap_start, event_time AS gap_end,
    date_diff('second', lag(event_time) OVER in_order, event_time) AS gap_seconds,
    lag(count(*)) OVER in_order AS rows_before, count(*) AS rows_after
FROM raw WHERE event_time IS NOT NULL GROUP BY event_time
WINDOW in_order AS (ORDER BY event_time)
QUALIFY gap_seconds > 10
