SELECT time, link, count(*) AS vcount, avg(speed) AS vspeed FROM positions GROUP BY time, link
