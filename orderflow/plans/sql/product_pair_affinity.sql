SELECT
    *, pair_orders / a_orders AS confidence_a_to_b, pair_orders / b_orders AS confidence_b_to_a,
    pair_orders / a_orders * (SELECT count(DISTINCT order_id) FROM basket_items) / b_orders AS lift
FROM basket_pairs
WHERE product_a < product_b AND pair_orders >= 3
