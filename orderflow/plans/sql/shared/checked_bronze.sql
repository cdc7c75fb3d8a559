SELECT
    bronze_events.*,
    concat_ws(
        ',',
        if(event_id IS NULL, 'missing_event_id', NULL),
        if(stage IS NULL, 'bad_event_type', NULL),
        if(order_id IS NULL, 'missing_order_id', NULL),
        if(customer_id IS NULL, 'missing_customer_id', NULL),
        if(event_timestamp IS NULL, 'missing_event_timestamp', NULL),
        if(event_type = 'order_item_added' AND product_id IS NULL, 'missing_product_id', NULL),
        if(event_type = 'order_item_added' AND coalesce(quantity, 0) <= 0, 'bad_quantity', NULL),
        if(event_type = 'order_item_added' AND coalesce(unit_price, 0) <= 0, 'bad_unit_price', NULL)
    ) AS reasons,
    reasons = '' AS is_valid,
    row_number() OVER (
        ORDER BY batch_id, ingest_time, event_id NULLS FIRST, event_type NULLS FIRST, order_id NULLS FIRST,
            customer_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
            event_timestamp NULLS FIRST
    ) AS place
FROM bronze_events LEFT JOIN life_cycle ON event_type = stage
