SELECT time, link, avg(speed) AS vspeed FROM raw_positions GROUP BY time, link
