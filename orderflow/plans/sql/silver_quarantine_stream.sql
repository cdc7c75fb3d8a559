SELECT batch_id, event_id, event_type, order_id, customer_id, product_id, quantity, unit_price, event_timestamp
FROM checked_bronze
WHERE NOT is_valid
QUALIFY row_number() OVER (PARTITION BY batch_id, event_id ORDER BY place) = 1
