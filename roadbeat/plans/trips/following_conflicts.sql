WITH readings AS (
    SELECT * FROM (
        SELECT DISTINCT name, t, link, x, v FROM trajectories SEMI JOIN road_links USING (link)
        WHERE isfinite(x) AND isfinite(v) AND v >= 0
    )
    QUALIFY count(*) OVER (PARTITION BY name, t) = 1
),
led AS (
    SELECT own.name, own.link, ahead.x - own.x AS gap, own.v - ahead.v AS closing
    FROM readings own
    JOIN readings ahead ON ahead.link = own.link AND ahead.t = own.t AND ahead.x > own.x
    QUALIFY row_number() OVER (PARTITION BY own.name, own.t ORDER BY ahead.x, ahead.v) = 1
)
SELECT name, link, count(*) AS led_readings, count(*) FILTER (closing > 0) AS closing_readings,
    min(gap) AS min_gap, min(gap / closing) FILTER (closing > 0) AS min_ttc
FROM led GROUP BY name, link
