SELECT
    batch_id, order_id, min(customer_id) AS customer_id, sum(total_items) AS total_items,
    sum(total_amount) AS total_amount, batch_id IN (SELECT batch_id FROM processed_batches) AS is_merged
FROM final_gold
GROUP BY batch_id, order_id
