SELECT msg_partition, msg_offset, content FROM messages
