SELECT
    order_id,
    last(customer_id ORDER BY batch_id NULLS FIRST) AS customer_id,
    if(bool_or(total_items IS NULL), NULL, sum(total_items))::BIGINT AS total_items,
    if(bool_or(total_amount IS NULL), NULL, sum(total_amount))::DECIMAL(22, 2) AS total_amount
FROM (SELECT * FROM silver_batch_sums UNION ALL BY NAME SELECT * FROM order_totals)
GROUP BY order_id
