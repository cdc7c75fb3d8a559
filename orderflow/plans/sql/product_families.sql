WITH RECURSIVE reachable AS (
    SELECT DISTINCT product_id, product_id AS relative FROM basket_items
    UNION
    SELECT product_id, product_b
    FROM reachable JOIN basket_pairs ON relative = product_a
    WHERE pair_orders >= 2 AND pair_orders >= 0.05 * (a_orders + b_orders - pair_orders)
)
SELECT product_id, min(relative) AS family_id, count(*) AS family_size FROM reachable GROUP BY product_id
