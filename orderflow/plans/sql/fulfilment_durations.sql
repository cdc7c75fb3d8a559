WITH legs AS (
    SELECT 'payment' AS leg, created_at AS began, paid_at AS ended FROM order_stages
    UNION ALL SELECT 'handling', paid_at, shipped_at FROM order_stages
    UNION ALL SELECT 'transit', shipped_at, delivered_at FROM order_stages
)
SELECT
    leg, date_trunc('week', timezone('UTC', began))::DATE AS week_start, count(*) AS order_count,
    avg(seconds) AS mean_seconds, quantile_cont(seconds, 0.5) AS median_seconds,
    quantile_cont(seconds, 0.95) AS p95_seconds
FROM (SELECT *, (epoch_us(ended) - epoch_us(began)) / 1e6 AS seconds FROM legs WHERE ended >= began)
GROUP BY leg, week_start
