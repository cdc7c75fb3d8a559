WITH days AS (
    SELECT
        timezone('UTC', event_timestamp)::DATE AS sales_date, count(DISTINCT order_id) AS order_count,
        sum(quantity)::BIGINT AS units, sum(line_amount)::DECIMAL(22, 2) AS revenue
    FROM first_items
    WHERE event_timestamp IS NOT NULL AND quantity IS NOT NULL AND line_amount IS NOT NULL
    GROUP BY sales_date
)
SELECT
    *,
    (sum(revenue) OVER (ORDER BY sales_date RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(22, 2) AS revenue_7d,
    (sum(revenue) OVER (PARTITION BY date_trunc('month', sales_date) ORDER BY sales_date))::DECIMAL(22, 2)
        AS revenue_month_to_date
FROM days
