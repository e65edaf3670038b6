WITH counts AS (
    SELECT link, event_time, sum(vcount)::BIGINT AS vcount FROM stats
    WHERE event_time BETWEEN '2024-01-01 00:00:00' AND '2024-06-28 23:59:59' GROUP BY ALL
),
per_link AS (
    SELECT link, count(vcount) AS occupied, min(vcount) AS lowest, max(vcount) AS highest,
        sum(vcount) AS total, (SELECT count(DISTINCT event_time) FROM counts) AS all_moments
    FROM road_links LEFT JOIN counts USING (link) GROUP BY link
)
SELECT link, occupied AS occupied_moments, all_moments - occupied AS empty_moments,
    CASE WHEN occupied < all_moments THEN 0 ELSE lowest END AS min_vcount,
    CASE WHEN all_moments > 0 THEN coalesce(highest, 0) END AS max_vcount,
    coalesce(total, 0) / nullif(all_moments, 0) AS mean_vcount
FROM per_link
