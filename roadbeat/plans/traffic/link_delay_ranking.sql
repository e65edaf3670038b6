WITH delays AS (
    SELECT link, sum(5 * dn * greatest(1 - v / free_flow_speed, 0)) AS delay_seconds,
        count(DISTINCT name) AS vehicles
    FROM grid_readings GROUP BY link
)
SELECT (row_number() OVER worst_first)::INTEGER AS place, link, delay_seconds, vehicles,
    delay_seconds / sum(delay_seconds) OVER () AS share,
    sum(delay_seconds) OVER worst_first / sum(delay_seconds) OVER () AS cumulative_share
FROM delays WINDOW worst_first AS (ORDER BY delay_seconds DESC, link)
QUALIFY place <= 100 AND delay_seconds > 0
