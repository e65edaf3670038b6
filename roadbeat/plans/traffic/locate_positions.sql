SELECT doc_id,
    CASE WHEN length IS NULL THEN 'unknown_link'
        WHEN position IS NULL OR NOT isfinite(position) THEN 'no_position'
        WHEN position::DOUBLE NOT BETWEEN 0 AND length THEN 'clamped' ELSE 'ok' END AS status,
    CASE WHEN status IN ('ok', 'clamped')
        THEN least(greatest(position::DOUBLE / length, 0), 1) END AS fraction,
    a.x + fraction * (b.x - a.x) AS map_x, a.y + fraction * (b.y - a.y) AS map_y
FROM raw_positions LEFT JOIN road_links USING (link)
LEFT JOIN road_nodes a ON a.node = from_node
LEFT JOIN road_nodes b ON b.node = to_node
