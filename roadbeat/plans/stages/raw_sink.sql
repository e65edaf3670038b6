SELECT name, origin, destination, time, link, position, spacing, speed,
    event_time, event_time::DATE AS event_date
FROM positions
