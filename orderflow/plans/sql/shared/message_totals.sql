WITH counted AS (
    SELECT * FROM parsed_messages
    WHERE event_id IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL
        AND event_timestamp IS NOT NULL AND event_type IN (SELECT stage FROM life_cycle)
        AND (event_type <> 'order_item_added' OR product_id IS NOT NULL AND quantity > 0 AND unit_price > 0)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_time, msg_partition, msg_offset) = 1
)
SELECT
    order_id, min(customer_id) AS customer_id, sum(quantity)::BIGINT AS total_items,
    sum(TRY_CAST(quantity * unit_price::DECIMAL(24, 2) AS DECIMAL(12, 2)))::DECIMAL(22, 2) AS total_amount,
    list(DISTINCT customer_id) AS customers
FROM counted
WHERE event_type = 'order_item_added'
GROUP BY order_id
