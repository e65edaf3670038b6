WITH plans AS (
    SELECT link, list_sum(signal_times)::BIGINT AS cycle,
        coalesce(list_sum(signal_times[1:signal_group]), 0) AS green_start,
        coalesce(signal_times[signal_group + 1], 0) AS green_seconds
    FROM road_links JOIN road_nodes ON node = to_node
    WHERE signal_group IS NOT NULL AND list_sum(signal_times) > 0
),
rows AS (
    SELECT link, t, (floor(t / cycle) * cycle)::BIGINT AS cycle_start,
        CASE WHEN v >= 0 AND v < 1 THEN name END AS queued,
        t - cycle_start >= green_start AND t - cycle_start < green_start + green_seconds AS green
    FROM trajectories JOIN plans USING (link)
),
queues AS (SELECT link, t, count(DISTINCT queued) AS queue FROM rows GROUP BY link, t)
SELECT link, cycle_start, max(queue) AS max_queue, first(t ORDER BY queue DESC, t) AS max_queue_t,
    count(DISTINCT queued) AS stopped_names,
    count(DISTINCT queued) FILTER (green) AS stopped_on_green
FROM rows JOIN queues USING (link, t) GROUP BY link, cycle_start
