WITH driven AS (
    SELECT name, string_agg(link, '>' ORDER BY enter_t) AS route,
        first(from_node ORDER BY enter_t) AS orig, last(to_node ORDER BY enter_t) AS dest
    FROM visits JOIN road_links USING (link) GROUP BY name
),
declared AS (SELECT name, min(orig) AS orig, min(dest) AS dest FROM trajectories GROUP BY name)
SELECT orig, dest, route, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY orig, dest) AS share,
    (rank() OVER (PARTITION BY orig, dest ORDER BY count(*) DESC))::INTEGER AS place
FROM driven JOIN declared USING (name, orig, dest) GROUP BY orig, dest, route
