SELECT doc_id, event_time, event_time::DATE AS event_date,
    strftime(event_time, '%d/%m/%Y %H:%M:%S') AS padded_time,
    name, origin, destination, time, link, position, spacing, speed
FROM raw
