SELECT batch_id, count(*) AS entries, false AS is_new FROM processed_batches GROUP BY batch_id
UNION ALL
SELECT DISTINCT batch_id, 1, true FROM final_gold ANTI JOIN processed_batches USING (batch_id)
