SELECT
    order_id, min(customer_id) AS customer_id, sum(quantity)::BIGINT AS total_items,
    sum(line_amount)::DECIMAL(22, 2) AS total_amount
FROM silver_events
WHERE event_type = 'order_item_added'
GROUP BY order_id
