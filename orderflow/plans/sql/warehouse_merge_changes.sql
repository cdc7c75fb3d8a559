SELECT
    batch_id, order_id,
    if(count(*) OVER earlier = 0, 'insert', 'update') AS action,
    (sum(total_items) OVER earlier)::BIGINT AS items_before,
    if(bool_or(total_amount IS NULL) OVER earlier, NULL, sum(total_amount) OVER earlier)::DECIMAL(22, 2)
        AS amount_before,
    (sum(total_items) OVER so_far)::BIGINT AS items_after,
    if(bool_or(total_amount IS NULL) OVER so_far, NULL, sum(total_amount) OVER so_far)::DECIMAL(22, 2)
        AS amount_after
FROM (SELECT * FROM gold_sums WHERE NOT is_merged UNION ALL BY NAME SELECT * FROM order_totals)
WINDOW
    so_far AS (PARTITION BY order_id ORDER BY batch_id NULLS FIRST),
    earlier AS (
        PARTITION BY order_id ORDER BY batch_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
QUALIFY batch_id IS NOT NULL
