WITH lines AS (
    SELECT customer_id, order_id, product_id, sum(quantity) AS units, min(event_timestamp) AS added_at
    FROM first_items
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY ALL
),
baskets AS (
    SELECT customer_id, order_id, list((product_id, units) ORDER BY product_id) AS basket,
        min(added_at) AS started_at
    FROM lines
    GROUP BY ALL
)
SELECT customer_id, order_id, lag(order_id) OVER equal_baskets AS previous_order_id, started_at
FROM baskets
WINDOW equal_baskets AS (PARTITION BY customer_id, basket ORDER BY started_at, order_id)
QUALIFY started_at <= lag(started_at) OVER equal_baskets + INTERVAL 10 MINUTES
