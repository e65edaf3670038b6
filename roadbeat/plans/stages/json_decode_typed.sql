SELECT msg_partition, msg_offset, object IS NOT NULL AS is_object,
    name, origin, destination, time, link, position, spacing, speed
FROM positions
