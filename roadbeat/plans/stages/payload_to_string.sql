SELECT msg_partition, msg_offset, text FROM message_texts
