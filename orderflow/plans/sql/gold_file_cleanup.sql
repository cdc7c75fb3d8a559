SELECT
    file_path,
    CASE
        WHEN NOT bool_and(batch_id IN (SELECT batch_id FROM processed_batches)) THEN 'kept'
        WHEN file_path IN (SELECT file_path FROM final_gold) THEN 'archived'
        ELSE 'deleted'
    END AS action,
    count(*) AS row_count,
    sum(total_items)::BIGINT AS total_items
FROM gold_order_batches
GROUP BY file_path
