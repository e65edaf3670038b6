SELECT time, link, count(*) AS vcount FROM raw_positions GROUP BY time, link
