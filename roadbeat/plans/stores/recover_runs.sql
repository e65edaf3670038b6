WITH gaps AS (
    SELECT event_time, epoch(event_time - lag(event_time) OVER (ORDER BY event_time))::BIGINT AS gap
    FROM (SELECT DISTINCT event_time FROM raw WHERE event_time IS NOT NULL)
), numbered AS (
    SELECT *, sum(coalesce(gap > 3600, true)::INT) OVER (ORDER BY event_time)::INT AS run_no FROM gaps
), clock AS (
    SELECT event_time, run_no, min(event_time) OVER so_far AS run_start,
        sum(if(gap <= 3600, greatest(gap // 5 * 5, 5), 0)) OVER so_far::BIGINT AS t
    FROM numbered WINDOW so_far AS (PARTITION BY run_no ORDER BY event_time)
)
SELECT run_no, run_start, name, origin AS orig, destination AS dest, t, link,
    position AS x, spacing AS s, speed AS v
FROM raw JOIN clock USING (event_time) WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name, event_time ORDER BY doc_id DESC) = 1
