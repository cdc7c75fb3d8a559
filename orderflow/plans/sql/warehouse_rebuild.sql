SELECT
    order_id, first(customer_id ORDER BY batch_id DESC, customer_id) AS customer_id,
    sum(total_items)::BIGINT AS total_items, sum(total_amount)::DECIMAL(22, 2) AS total_amount,
    count(*) - count(total_amount) AS unknown_amounts
FROM (SELECT DISTINCT * EXCLUDE (file_path) FROM final_gold)
GROUP BY order_id
