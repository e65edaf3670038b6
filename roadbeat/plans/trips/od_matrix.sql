SELECT orig, dest, (floor(depart / 300) * 300)::BIGINT AS slot_start, count(*) AS trips,
    sum(dn)::BIGINT AS vehicles, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM (
    SELECT orig, dest, min(t) AS depart, max(t) - min(t) AS seconds, max(dn) AS dn
    FROM departed GROUP BY name, orig, dest
)
GROUP BY 1, 2, 3
