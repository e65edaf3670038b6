SELECT time, link, count(*) AS vcount, avg(speed) AS vspeed, sum(speed) AS speed_sum,
    count(speed) AS speed_n, event_time, event_time::DATE AS event_date
FROM positions GROUP BY time, link, event_time
