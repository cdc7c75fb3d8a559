WITH owners AS (
    SELECT order_id, min(customer_id) AS owner_id FROM silver_events
    GROUP BY order_id HAVING count(DISTINCT customer_id) = 1
),
repaired AS (
    SELECT
        event_id, lower(trim(event_type, ' ')) AS event_type, order_id,
        coalesce(customer_id, owner_id) AS customer_id, product_id, quantity, unit_price, event_timestamp
    FROM quarantined_events LEFT JOIN owners USING (order_id)
)
SELECT * FROM repaired ANTI JOIN silver_events USING (event_id)
WHERE event_id IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL
    AND event_timestamp IS NOT NULL AND event_type IN (SELECT stage FROM life_cycle)
    AND (event_type <> 'order_item_added' OR product_id IS NOT NULL AND quantity > 0 AND unit_price > 0)
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_type, order_id, customer_id, product_id NULLS FIRST, quantity NULLS FIRST,
        unit_price NULLS FIRST, event_timestamp
) = 1
