WITH points AS (
    SELECT link, speed, vcount / (length * coalesce(number_of_lanes, 1)) AS density
    FROM observations JOIN road_links USING (link)
),
lines AS (
    SELECT link, count(*) AS points, regr_intercept(speed, density) AS intercept,
        regr_slope(speed, density) AS slope
    FROM points GROUP BY link HAVING count(*) >= 30 AND count(DISTINCT density) >= 2
)
SELECT link, lines.points, intercept, slope,
    sqrt(avg(pow(speed - intercept - slope * density, 2))) AS rmse
FROM lines JOIN points USING (link) GROUP BY ALL
