WITH checks AS (
    SELECT stored_at::DATE AS stored_date, unnest([
        {field: 'name', absent: name IS NULL,
            valid: name <> '' AND name NOT LIKE ' %' AND name NOT LIKE '% '},
        {field: 'origin', absent: origin IS NULL, valid: origin IN (SELECT node FROM road_nodes)},
        {field: 'destination', absent: destination IS NULL,
            valid: destination IN (SELECT node FROM road_nodes)},
        {field: 'time', absent: time IS NULL, valid: event_time IS NOT NULL},
        {field: 'link', absent: link IS NULL, valid: link IN (SELECT link FROM road_links)},
        {field: 'position', absent: position IS NULL, valid: isfinite(position) AND position >= 0},
        {field: 'spacing', absent: spacing IS NULL, valid: isfinite(spacing) AND spacing >= 0},
        {field: 'speed', absent: speed IS NULL, valid: isfinite(speed) AND speed >= 0}
    ], recursive := true)
    FROM raw
)
SELECT stored_date, field, count(*) AS row_count, count(*) FILTER (absent) AS null_count,
    count(*) FILTER (NOT absent AND NOT valid) AS invalid_count
FROM checks GROUP BY stored_date, field
