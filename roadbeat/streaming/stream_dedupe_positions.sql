SELECT name, event_time, msg_partition, msg_offset, link, position, speed FROM positions
WHERE name IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY name, event_time ORDER BY broker_ts, msg_partition, msg_offset
) = 1
