SELECT name, origin, destination, strftime(event_time, '%d/%m/%Y %H:%M:%S') AS time, link,
    position, spacing, speed
FROM published
