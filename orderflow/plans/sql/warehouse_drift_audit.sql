WITH expected AS (
    SELECT
        order_id, sum(total_items)::BIGINT AS expected_items,
        if(bool_or(total_amount IS NULL), NULL, sum(total_amount))::DECIMAL(22, 2) AS expected_amount
    FROM gold_sums
    WHERE is_merged
    GROUP BY order_id
)
SELECT
    order_id,
    CASE WHEN total_items IS NULL THEN 'not_in_target' WHEN expected_items IS NULL THEN 'not_in_gold'
        ELSE 'differs' END AS status,
    expected_items, expected_amount, total_items AS stored_items, total_amount AS stored_amount
FROM expected FULL JOIN order_totals USING (order_id)
WHERE expected_items IS DISTINCT FROM total_items OR expected_amount IS DISTINCT FROM total_amount
