SELECT
    batch_id, count(*) AS order_rows, sum(total_items)::BIGINT AS total_items,
    sum(total_amount)::DECIMAL(22, 2) AS total_amount
FROM silver_batch_sums
GROUP BY batch_id
