WITH RECURSIVE links AS (
    SELECT product_a, product_b, pair_orders / sum(pair_orders) OVER (PARTITION BY product_a) AS share
    FROM basket_pairs
    WHERE pair_orders >= 2
),
products AS (
    SELECT product_a AS product_id, count(*) AS neighbours, count(*) OVER () AS n FROM links GROUP BY product_a
),
scores AS (
    SELECT 0 AS iteration, product_id, n, 1 / n AS score FROM products
    UNION ALL
    SELECT iteration + 1, product_b, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN links ON product_id = product_a
    WHERE iteration < 20
    GROUP BY iteration, product_b, n
)
SELECT product_id, neighbours, score FROM scores JOIN products USING (product_id) WHERE iteration = 20
