SELECT msg_partition, msg_offset, event_id, order_id FROM parsed_messages
