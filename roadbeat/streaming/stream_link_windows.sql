SELECT link, window_start, count(*) AS vcount, avg(finite_speed) AS vspeed,
    max(finite_speed) AS max_speed
FROM (
    SELECT *,
        time_bucket(INTERVAL 30 SECONDS, event_time) - to_seconds(unnest([0, 30])) AS window_start
    FROM positions WHERE event_time IS NOT NULL AND link IS NOT NULL
)
GROUP BY link, window_start
