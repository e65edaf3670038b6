SELECT orig, t, count(*) AS waiting_names, sum(dn)::BIGINT AS waiting_vehicles,
    max(t - since) AS longest_wait
FROM (
    SELECT orig, t, max(dn) AS dn, min(t) OVER (PARTITION BY orig, name) AS since
    FROM trajectories WHERE link = 'waiting_at_origin_node' GROUP BY orig, name, t
)
GROUP BY orig, t
