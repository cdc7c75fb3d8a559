WITH per_id AS (
    SELECT
        batch_id, event_id, count(*) AS copies,
        count(DISTINCT (event_type, order_id, customer_id, product_id, quantity, unit_price, event_timestamp))
            AS versions
    FROM checked_bronze
    WHERE NOT is_valid
    GROUP BY batch_id, event_id
)
SELECT
    batch_id,
    coalesce(sum(copies), 0)::BIGINT AS invalid_rows,
    coalesce(sum(versions), 0)::BIGINT AS distinct_rows,
    count(copies) AS kept_rows,
    coalesce(sum(versions - 1) FILTER (event_id IS NULL), 0)::BIGINT AS lost_null_id,
    coalesce(sum(versions - 1) FILTER (event_id IS NOT NULL), 0)::BIGINT AS lost_shared_id
FROM (SELECT DISTINCT batch_id FROM bronze_events) LEFT JOIN per_id USING (batch_id)
GROUP BY batch_id
