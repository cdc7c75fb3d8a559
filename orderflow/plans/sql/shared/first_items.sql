SELECT * FROM first_events WHERE event_type = 'order_item_added'
