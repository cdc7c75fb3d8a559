SELECT * FROM (VALUES
    (1, 'order_created'), (2, 'order_item_added'), (3, 'payment_completed'),
    (4, 'order_shipped'), (5, 'order_delivered')
) AS stages(place, stage)
