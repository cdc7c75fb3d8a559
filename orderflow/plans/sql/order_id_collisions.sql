SELECT
    order_id, customer_id, count(*) OVER (PARTITION BY order_id) AS customer_count, count(*) AS item_events,
    sum(line_amount)::DECIMAL(22, 2) AS amount
FROM first_items
GROUP BY order_id, customer_id
QUALIFY customer_count > 1
