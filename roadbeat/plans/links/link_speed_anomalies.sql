WITH centred AS (
    SELECT doc_id, link, vspeed, median(vspeed) OVER (PARTITION BY link) AS median_speed
    FROM link_stats WHERE link IS NOT NULL AND isfinite(vspeed)
    QUALIFY count(*) OVER (PARTITION BY link) >= 30
)
SELECT *, median(abs(vspeed - median_speed)) OVER (PARTITION BY link) AS mad,
    (vspeed - median_speed) / mad AS score
FROM centred QUALIFY mad >= 0.01 AND abs(vspeed - median_speed) > 5 * mad
