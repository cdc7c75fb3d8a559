SELECT
    batch_id, row_number() OVER (ORDER BY batch_id) AS merge_order, count(*) AS row_count,
    count(DISTINCT order_id) AS order_count
FROM final_gold ANTI JOIN processed_batches USING (batch_id)
GROUP BY batch_id
