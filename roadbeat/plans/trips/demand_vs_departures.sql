WITH plans AS (
    SELECT orig, dest, slot_start,
        sum(demand * (least(times.end_t, slot_start + 300) - greatest(times.start_t, slot_start)))
            AS planned
    FROM trip_demands JOIN range(0, 3600, 300) AS slots(slot_start)
        ON times.start_t < slot_start + 300 AND times.end_t > slot_start
    WHERE isfinite(demand) AND demand > 0 AND times.start_t < times.end_t GROUP BY ALL
),
trips AS (
    SELECT orig, dest, depart // 300 * 300 AS slot_start, sum(dn)::BIGINT AS departed
    FROM (
        SELECT orig, dest, min(t) AS depart, max(dn) AS dn FROM departed
        WHERE dest IS NOT NULL GROUP BY name, orig, dest
    )
    WHERE depart BETWEEN 0 AND 3599 GROUP BY ALL
)
SELECT orig, dest, slot_start, coalesce(plans.planned, 0) AS planned,
    coalesce(trips.departed, 0) AS departed,
    coalesce(trips.departed, 0) / plans.planned AS served_ratio
FROM plans FULL JOIN trips USING (orig, dest, slot_start)
