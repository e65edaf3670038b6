WITH served AS (
    SELECT link, sum(dn) AS vehicles
    FROM moves JOIN (SELECT name, max(dn) AS dn FROM trajectories GROUP BY name) USING (name)
    WHERE left_at = joined_at GROUP BY link
),
signal_groups AS (
    SELECT node, signal_group, coalesce(signal_times[signal_group + 1], 0) AS green_seconds,
        max(coalesce(vehicles, 0) / coalesce(number_of_lanes, 1)) AS vehicles_per_lane
    FROM road_links JOIN road_nodes ON node = to_node LEFT JOIN served USING (link)
    WHERE signal_group IS NOT NULL AND list_sum(signal_times) > 0 GROUP BY ALL
),
junctions AS (
    SELECT node, least(7, avg(green_seconds)) AS assured, sum(vehicles_per_lane) AS traffic,
        sum(green_seconds) - assured * count(*) AS spare
    FROM signal_groups GROUP BY node
)
SELECT signal_groups.*, assured + spare * vehicles_per_lane / traffic AS advised_seconds
FROM signal_groups JOIN junctions USING (node) WHERE traffic > 0
