WITH live AS (
    SELECT link, date_trunc('minute', event_time) AS minute_start, count(*) AS readings,
        avg(speed) AS live_speed
    FROM raw WHERE link IS NOT NULL AND event_time IS NOT NULL AND isfinite(speed) AND speed >= 0
    GROUP BY 1, 2
),
usual AS (
    SELECT days.link, day, sum(vspeed * vcount) / sum(vcount) AS usual_speed
    FROM (SELECT DISTINCT link, minute_start::DATE AS day FROM live) days
    JOIN stats ON stats.link = days.link AND event_time::DATE < day AND finite_speed >= 0
    GROUP BY ALL
)
SELECT live.*, usual_speed, live_speed / nullif(usual_speed, 0) AS speed_ratio
FROM live LEFT JOIN usual ON usual.link = live.link AND day = minute_start::DATE
