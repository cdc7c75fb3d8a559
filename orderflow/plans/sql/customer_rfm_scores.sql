SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM (
    SELECT
        customer_id, timezone('UTC', max(processing_timestamp))::DATE AS last_date,
        count(DISTINCT order_id) AS order_count, coalesce(sum(line_amount), 0)::DECIMAL(22, 2) AS spend
    FROM first_items
    GROUP BY customer_id
)
