SELECT link AS from_link, next_link AS to_link, left_at AS node, count(*) AS turns,
    sum(dn)::BIGINT AS vehicles, count(*) / sum(count(*)) OVER (PARTITION BY link) AS share
FROM moves JOIN (SELECT name, max(dn) AS dn FROM trajectories GROUP BY name) USING (name)
WHERE left_at = joined_at GROUP BY link, next_link, left_at
