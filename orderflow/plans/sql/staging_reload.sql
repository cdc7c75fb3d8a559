SELECT
    file_path, count(*) AS row_count, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
    sum(total_items)::BIGINT AS total_items, sum(total_amount)::DECIMAL(22, 2) AS total_amount
FROM final_gold
GROUP BY file_path
