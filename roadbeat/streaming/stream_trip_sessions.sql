WITH marked AS (
    SELECT *, date_diff(
        'second', lag(event_time) OVER (PARTITION BY name ORDER BY event_time), event_time
    ) >= 120 AS resumes
    FROM raw WHERE name IS NOT NULL AND event_time IS NOT NULL
)
SELECT name, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS row_count,
    count(DISTINCT link) AS links, avg(speed) FILTER (isfinite(speed) AND speed >= 0) AS mean_speed
FROM (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY name ORDER BY event_time) AS trip
    FROM marked
)
GROUP BY name, trip
