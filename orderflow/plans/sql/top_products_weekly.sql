WITH ranked AS (
    SELECT
        date_trunc('week', timezone('UTC', event_timestamp))::DATE AS week_start, product_id,
        (row_number() OVER (PARTITION BY week_start ORDER BY sum(line_amount) DESC, product_id))::INTEGER
            AS sales_rank,
        sum(quantity)::BIGINT AS units, sum(line_amount)::DECIMAL(22, 2) AS revenue
    FROM first_items
    WHERE product_id IS NOT NULL AND event_timestamp IS NOT NULL AND quantity IS NOT NULL
        AND line_amount IS NOT NULL
    GROUP BY week_start, product_id
)
SELECT ranked.*, earlier.sales_rank AS previous_rank
FROM ranked LEFT JOIN ranked AS earlier
    ON earlier.product_id = ranked.product_id AND earlier.week_start = ranked.week_start - 7
WHERE ranked.sales_rank <= 10
