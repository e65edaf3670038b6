SELECT if(expired, 'history', 'raw') AS tier, if(expired, NULL, doc_id) AS doc_id,
    date_trunc('minute', event_time) AS minute_start, link, count(*) AS positions,
    count(*) FILTER (isfinite(speed)) AS speed_readings,
    avg(speed::DOUBLE) FILTER (isfinite(speed)) AS mean_speed
FROM (SELECT *, coalesce(stored_at < '2024-02-01', false) AS expired FROM raw)
GROUP BY 1, 2, 3, 4
