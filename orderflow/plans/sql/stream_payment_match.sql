SELECT
    created.order_id, created.event_id AS created_event_id, payment.event_id AS payment_event_id,
    created.event_timestamp AS created_at, payment.event_timestamp AS paid_at
FROM first_events AS created LEFT JOIN first_events AS payment
    ON payment.order_id = created.order_id AND payment.event_type = 'payment_completed'
    AND payment.event_timestamp BETWEEN created.event_timestamp AND created.event_timestamp + INTERVAL 1 HOUR
WHERE created.event_type = 'order_created' AND created.event_timestamp IS NOT NULL
