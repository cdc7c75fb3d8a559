SELECT event_id, event_type, order_id, customer_id, product_id, quantity, unit_price, event_timestamp
FROM parsed_messages
