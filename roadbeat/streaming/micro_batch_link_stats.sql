SELECT time_bucket(INTERVAL 5 SECONDS, broker_ts) AS batch_start, time, link, count(*) AS vcount,
    avg(speed) AS vspeed
FROM positions GROUP BY 1, 2, 3
