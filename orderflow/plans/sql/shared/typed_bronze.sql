SELECT
    batch_id, place, event_id, event_type, order_id, customer_id, product_id, quantity, unit_price,
    CASE
        WHEN regexp_matches(trim(event_timestamp), '^\d{4}-\d\d-\d\d.*[Z+-]')
            THEN TRY_CAST(trim(event_timestamp) AS TIMESTAMPTZ)
        WHEN regexp_matches(trim(event_timestamp), '^\d{4}-\d\d-\d\d')
            THEN timezone('UTC', TRY_CAST(trim(event_timestamp) AS TIMESTAMP))
    END AS event_timestamp,
    TRY_CAST(quantity * CAST(unit_price AS DECIMAL(24, 2)) AS DECIMAL(12, 2)) AS line_amount
FROM checked_bronze
WHERE is_valid
