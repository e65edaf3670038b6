WITH daily AS (
    SELECT event_time::DATE AS event_date, link,
        sum(vcount) / count(DISTINCT event_time) AS occupancy,
        sum(finite_speed * vcount) / sum(vcount) FILTER (finite_speed IS NOT NULL) AS speed
    FROM stats WHERE event_time IS NOT NULL AND link IS NOT NULL GROUP BY ALL
),
entries AS (
    SELECT event_date, link, 'least_occupied' AS ranking, occupancy AS score, occupancy AS key
    FROM daily
    UNION ALL SELECT event_date, link, 'busiest', occupancy, -occupancy FROM daily
    UNION ALL SELECT event_date, link, 'fastest', speed, -speed FROM daily WHERE speed IS NOT NULL
)
SELECT event_date, ranking,
    (row_number() OVER (PARTITION BY event_date, ranking ORDER BY key, link))::INTEGER AS place,
    link, score
FROM entries QUALIFY place <= 5
