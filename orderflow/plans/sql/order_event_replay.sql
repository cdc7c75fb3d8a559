WITH headers AS (
    SELECT
        o_orderkey, 'ORD-' || o_orderkey AS order_id, 'CUST-' || o_custkey AS customer_id,
        strftime(o_orderdate, '%Y-%m-%dT%H:%M:%S+00:00') AS event_timestamp
    FROM orders
)
SELECT
    'I-' || l_orderkey || '-' || l_linenumber || '-' || l_partkey || '-' || l_suppkey AS event_id,
    'order_item_added' AS event_type, order_id, customer_id, 'PROD-' || l_partkey AS product_id,
    TRY_CAST(trunc(l_quantity) AS INTEGER) AS quantity,
    TRY_CAST(l_extendedprice::VARCHAR AS DECIMAL(10, 2)) AS unit_price, event_timestamp
FROM lineitem JOIN headers ON l_orderkey = o_orderkey
UNION ALL
SELECT 'L-' || o_orderkey || '-' || stage, stage, order_id, customer_id, NULL, NULL, NULL, event_timestamp
FROM (
    SELECT *, unnest(['order_created', 'payment_completed', 'order_shipped', 'order_delivered']) AS stage
    FROM headers
)
