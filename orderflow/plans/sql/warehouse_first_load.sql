SELECT
    order_id, arg_max(customer_id, batch_id) AS customer_id, sum(total_items)::BIGINT AS total_items,
    if(bool_or(total_amount IS NULL), NULL, sum(total_amount))::DECIMAL(22, 2) AS total_amount
FROM gold_sums
GROUP BY order_id
