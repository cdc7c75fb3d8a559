WITH finished AS (
    SELECT
        batch_id, count(*) AS final_rows, count(*) FILTER (copy > 1) AS surplus_rows,
        sum(total_amount) FILTER (copy > 1) AS surplus_amount
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY batch_id, order_id, customer_id, total_items, total_amount) AS copy
        FROM final_gold
    )
    GROUP BY batch_id
)
SELECT
    batch_id, coalesce(final_rows, 0) AS final_rows,
    coalesce(all_rows, 0) - coalesce(final_rows, 0) AS unfinished_rows,
    coalesce(surplus_rows, 0) AS surplus_rows, coalesce(surplus_amount, 0)::DECIMAL(22, 2) AS surplus_amount,
    coalesce(registered, false) AS registered
FROM (SELECT batch_id, count(*) AS all_rows FROM gold_order_batches GROUP BY batch_id)
LEFT JOIN finished USING (batch_id)
FULL JOIN (SELECT DISTINCT batch_id, true AS registered FROM processed_batches) USING (batch_id)
