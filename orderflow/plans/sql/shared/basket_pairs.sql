SELECT
    a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.product_orders AS a_orders, b.product_orders AS b_orders
FROM basket_items AS a JOIN basket_items AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY ALL
