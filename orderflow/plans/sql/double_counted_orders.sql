SELECT
    order_id, coalesce(sum(quantity), 0)::BIGINT AS reported_items,
    coalesce(sum(line_amount), 0)::DECIMAL(22, 2) AS reported_amount,
    count(*) FILTER (is_repeat) AS repeat_rows,
    coalesce(sum(quantity) FILTER (is_repeat), 0)::BIGINT AS excess_items,
    coalesce(sum(line_amount) FILTER (is_repeat), 0)::DECIMAL(22, 2) AS excess_amount
FROM (
    SELECT *, processing_timestamp > min(processing_timestamp) OVER (PARTITION BY event_id) AS is_repeat
    FROM silver_events
)
WHERE event_type = 'order_item_added'
GROUP BY order_id
HAVING repeat_rows > 0
