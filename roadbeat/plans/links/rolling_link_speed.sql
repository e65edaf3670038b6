SELECT DISTINCT link, event_time,
    (sum(vcount) OVER (PARTITION BY link, event_time))::BIGINT AS vcount,
    (sum(vcount) OVER last_minute)::BIGINT AS rolling_count,
    sum(finite_speed * vcount) FILTER (finite_speed >= 0) OVER last_minute
        / sum(vcount) FILTER (finite_speed >= 0) OVER last_minute AS rolling_speed
FROM stats WHERE event_time IS NOT NULL AND link IS NOT NULL
WINDOW last_minute AS (
    PARTITION BY link ORDER BY event_time
    RANGE BETWEEN INTERVAL 59 SECONDS PRECEDING AND CURRENT ROW
)
QUALIFY row_number() OVER (PARTITION BY link, event_time) = 1
