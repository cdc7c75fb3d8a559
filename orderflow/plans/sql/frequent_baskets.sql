WITH RECURSIVE held AS (
    SELECT order_id, [product_id] AS products FROM basket_items
    UNION ALL
    SELECT order_id, list_append(products, product_id)
    FROM held JOIN basket_items USING (order_id)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id)
        >= (SELECT greatest(3, 0.0005 * count(DISTINCT order_id)) FROM basket_items)
)
SELECT products, len(products)::INTEGER AS set_size, count(*) AS order_count
FROM held
WHERE len(products) >= 2
GROUP BY products
