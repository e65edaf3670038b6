WITH dated AS (
    SELECT time, link, speed, event_time::DATE AS event_date,
        coalesce(event_time::DATE < (max(broker_ts) OVER ())::DATE, true) AS closed
    FROM positions
)
SELECT event_date, link, closed, count(*) AS raw_rows, count(*) AS vcount, avg(speed) AS vspeed,
    CASE WHEN closed THEN count(DISTINCT [time]) END AS stats_rows
FROM dated GROUP BY event_date, link, closed
