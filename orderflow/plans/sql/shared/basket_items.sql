SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS product_orders
FROM silver_events
WHERE event_type = 'order_item_added' AND product_id IS NOT NULL
GROUP BY order_id, product_id
