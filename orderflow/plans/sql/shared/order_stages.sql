SELECT
    order_id,
    min(event_timestamp) FILTER (event_type = 'order_created') AS created_at,
    min(event_timestamp) FILTER (event_type = 'payment_completed') AS paid_at,
    min(event_timestamp) FILTER (event_type = 'order_shipped') AS shipped_at,
    min(event_timestamp) FILTER (event_type = 'order_delivered') AS delivered_at,
    min(processing_timestamp) FILTER (event_type = 'payment_completed') AS paid_seen,
    min(processing_timestamp) FILTER (event_type = 'order_shipped') AS shipped_seen,
    list(event_type) AS types
FROM first_events
GROUP BY order_id
