SELECT coalesce(a.time, b.time) AS time, coalesce(a.link, b.link) AS link,
    coalesce(a.n, 0) AS raw_count, coalesce(b.n, 0) AS stats_count,
    stats_count - raw_count AS difference,
    CASE WHEN b.n IS NULL THEN 'raw_only' WHEN a.n IS NULL THEN 'stats_only'
        ELSE 'count_differs' END AS status
FROM (SELECT time, link, count(*) AS n FROM raw_positions GROUP BY ALL) a
FULL JOIN (SELECT time, link, sum(vcount)::BIGINT AS n FROM link_stats GROUP BY ALL) b
    ON a.time IS NOT DISTINCT FROM b.time AND a.link IS NOT DISTINCT FROM b.link
WHERE a.n IS DISTINCT FROM b.n
