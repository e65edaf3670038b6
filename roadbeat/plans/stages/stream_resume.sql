SELECT msg_partition, count(*) AS messages_read, max(msg_offset) + 1 AS next_offset
FROM position_messages GROUP BY msg_partition
