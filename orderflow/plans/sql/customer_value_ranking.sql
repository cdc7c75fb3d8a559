SELECT
    *, rank() OVER (ORDER BY spend DESC) AS spend_rank,
    (sum(spend) OVER (ORDER BY spend DESC))::DOUBLE / nullif(sum(spend) OVER (), 0)::DOUBLE AS cumulative_share
FROM (
    SELECT
        customer_id, count(*) AS order_count, sum(total_items)::BIGINT AS total_items,
        coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS spend
    FROM order_totals
    GROUP BY customer_id
)
