SELECT
    order_id, first(customer_id ORDER BY processing_timestamp DESC, customer_id) AS customer_id,
    sum(quantity)::BIGINT AS total_items, sum(line_amount)::DECIMAL(22, 2) AS total_amount,
    max(processing_timestamp) AS updated_at
FROM first_items
GROUP BY order_id
