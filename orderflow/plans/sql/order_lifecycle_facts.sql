SELECT
    order_id, min(customer_id) AS customer_id, created_at, paid_at, shipped_at, delivered_at,
    count(*) FILTER (event_type = 'order_item_added') AS item_events,
    (sum(quantity) FILTER (event_type = 'order_item_added'))::BIGINT AS total_items,
    (sum(line_amount) FILTER (event_type = 'order_item_added'))::DECIMAL(22, 2) AS total_amount
FROM first_events JOIN order_stages USING (order_id)
GROUP BY ALL
