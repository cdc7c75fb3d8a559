SELECT
    batch_id, rule_name,
    count(*) FILTER (
        event_type = 'order_item_added'
        OR rule_name NOT IN ('missing_product_id', 'bad_quantity', 'bad_unit_price')
    ) AS checked_rows,
    count(*) FILTER (list_contains(string_split(reasons, ','), rule_name)) AS failed_rows,
    failed_rows / nullif(checked_rows, 0) AS fail_rate
FROM (
    SELECT *, unnest([
        'missing_event_id', 'bad_event_type', 'missing_order_id', 'missing_customer_id',
        'missing_event_timestamp', 'missing_product_id', 'bad_quantity', 'bad_unit_price'
    ]) AS rule_name
    FROM checked_bronze
)
GROUP BY batch_id, rule_name
