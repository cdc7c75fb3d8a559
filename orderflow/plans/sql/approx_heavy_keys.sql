SELECT column_name, key_value, count(*) AS estimated_rows
FROM bronze_events UNPIVOT (key_value FOR column_name IN (event_id, order_id, customer_id, product_id))
GROUP BY column_name, key_value
QUALIFY count(*) * 400 >= sum(count(*)) OVER (PARTITION BY column_name)
