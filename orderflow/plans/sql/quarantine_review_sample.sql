WITH breaches AS (
    SELECT DISTINCT event_id, unnest([
        if(event_type IN (SELECT stage FROM life_cycle), NULL, 'bad_event_type'),
        if(order_id IS NULL, 'missing_order_id', NULL),
        if(customer_id IS NULL, 'missing_customer_id', NULL),
        if(event_timestamp IS NULL, 'missing_event_timestamp', NULL),
        if(event_type = 'order_item_added' AND product_id IS NULL, 'missing_product_id', NULL),
        if(event_type = 'order_item_added' AND coalesce(quantity, 0) <= 0, 'bad_quantity', NULL),
        if(event_type = 'order_item_added' AND coalesce(unit_price, 0) <= 0, 'bad_unit_price', NULL)
    ]) AS rule_name
    FROM quarantined_events
)
SELECT
    rule_name, event_id,
    (row_number() OVER (PARTITION BY rule_name ORDER BY sha256(event_id)))::INTEGER AS sample_no,
    count(*) OVER (PARTITION BY rule_name) AS population
FROM breaches
WHERE event_id IS NOT NULL AND rule_name IS NOT NULL
QUALIFY sample_no <= 25
