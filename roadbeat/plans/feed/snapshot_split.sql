SELECT ticks.time, count(name) OVER (PARTITION BY ticks.time) AS snapshot_size,
    name, origin, destination, link, position, spacing, speed
FROM range(0, 600, 5) AS ticks(time) LEFT JOIN renamed ON renamed.time = ticks.time
