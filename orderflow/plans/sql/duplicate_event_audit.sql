SELECT
    event_id, count(*) AS copies, count(DISTINCT batch_id) AS batch_count,
    count(DISTINCT (event_type, order_id, customer_id, product_id, quantity, unit_price, event_timestamp))
        AS versions,
    min(ingest_time) AS first_ingest, max(ingest_time) AS last_ingest
FROM bronze_events
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING copies > 1
