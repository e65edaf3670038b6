SELECT link, (floor(t / 60) * 60)::BIGINT AS minute_start, sum(5 * dn)::BIGINT AS vehicle_seconds,
    sum(5 * dn * v) AS vehicle_metres, vehicle_seconds / (60 * length) AS density,
    vehicle_metres / (60 * length) AS flow,
    vehicle_metres / nullif(vehicle_seconds, 0) AS mean_speed
FROM grid_readings GROUP BY link, length, minute_start
