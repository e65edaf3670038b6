SELECT up.link AS upstream, down.link AS downstream,
    date_diff('minute', cause.minute_start, effect.minute_start)::INTEGER AS lag_minutes,
    count(*) AS minutes,
    CASE
        WHEN least(
            max(cause.speed) - min(cause.speed), max(effect.speed) - min(effect.speed)
        ) >= 0.001
        THEN corr(cause.speed, effect.speed)
    END AS correlation
FROM road_links up
JOIN road_links down ON up.to_node = down.from_node AND up.link <> down.link
JOIN minute_speeds cause ON cause.link = down.link
JOIN minute_speeds effect ON effect.link = up.link
    AND effect.minute_start BETWEEN cause.minute_start AND cause.minute_start + INTERVAL 2 MINUTES
GROUP BY 1, 2, 3 HAVING count(*) >= 10
