WITH usual AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS usual_price
    FROM silver_events
    WHERE event_type = 'order_item_added' AND unit_price > 0
    GROUP BY product_id
)
SELECT
    batch_id, event_id, product_id, unit_price, usual_price,
    CASE
        WHEN usual_price IS NULL THEN 'no_history'
        WHEN unit_price > usual_price * 5 THEN 'too_high'
        WHEN unit_price < usual_price * 0.2 THEN 'too_low'
    END AS verdict
FROM bronze_events LEFT JOIN usual USING (product_id)
WHERE event_type = 'order_item_added' AND product_id IS NOT NULL AND unit_price > 0 AND verdict IS NOT NULL
