WITH cells AS (
    SELECT link, (floor(t / 60) * 60)::BIGINT AS minute_start, sum(5 * dn) / 60 AS vehicles,
        sum(5 * dn * v) / 60 AS production, vehicles / min(length) AS density
    FROM grid_readings GROUP BY link, minute_start
)
SELECT minute_start, count(*) AS used_links, sum(vehicles) AS vehicles,
    sum(production) AS production, sum(production) / nullif(sum(vehicles), 0) AS mean_speed,
    stddev_pop(density) AS density_spread
FROM cells GROUP BY minute_start
