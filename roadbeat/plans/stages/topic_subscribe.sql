SELECT msg_partition, msg_offset, broker_ts, octet_length(value)::INTEGER AS payload_bytes
FROM message_texts
