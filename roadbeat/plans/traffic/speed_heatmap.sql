SELECT link, date_trunc('minute', event_time) AS minute_start,
    (floor(position::DOUBLE / 50) * 50)::BIGINT AS section_start, count(*) AS readings,
    count(DISTINCT name) AS vehicles, avg(speed) AS mean_speed, min(speed)::DOUBLE AS min_speed
FROM raw JOIN road_links USING (link)
WHERE event_time IS NOT NULL AND position::DOUBLE BETWEEN 0 AND length AND isfinite(speed)
    AND speed >= 0
GROUP BY 1, 2, 3
