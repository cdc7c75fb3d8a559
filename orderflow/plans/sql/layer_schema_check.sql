WITH event(column_name, declared_type) AS (
    VALUES
        ('event_id', 'string'), ('event_type', 'string'), ('order_id', 'string'), ('customer_id', 'string'),
        ('product_id', 'string'), ('quantity', 'int'), ('unit_price', 'decimal(10,2)')
),
declared(layer, column_name, declared_type) AS (
    SELECT unnest(['bronze', 'silver', 'quarantine']), * FROM event
    UNION ALL
    VALUES
        ('bronze', 'event_timestamp', 'string'), ('quarantine', 'event_timestamp', 'string'),
        ('silver', 'event_timestamp', 'timestamp'), ('silver', 'line_amount', 'decimal(12,2)'),
        ('silver', 'processing_timestamp', 'timestamp')
),
described AS (
    SELECT 'bronze' AS layer, column_name, column_type FROM (DESCRIBE bronze_events)
    UNION ALL SELECT 'silver', column_name, column_type FROM (DESCRIBE silver_events)
    UNION ALL SELECT 'quarantine', column_name, column_type FROM (DESCRIBE quarantined_events)
),
counted AS (
    UNPIVOT (
        SELECT 'bronze' AS layer, count(COLUMNS(*)) FROM bronze_events
        UNION ALL BY NAME SELECT 'silver' AS layer, count(COLUMNS(*)) FROM silver_events
        UNION ALL BY NAME SELECT 'quarantine' AS layer, count(COLUMNS(*)) FROM quarantined_events
    ) ON COLUMNS(* EXCLUDE layer) INTO NAME column_name VALUE value_count
)
SELECT
    layer, column_name,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
        ELSE lower(column_type)
    END AS stored_type,
    declared_type,
    CASE
        WHEN declared_type IS NULL THEN 'undeclared' WHEN stored_type IS NULL THEN 'missing'
        WHEN stored_type <> declared_type THEN 'retyped' ELSE 'ok'
    END AS status,
    coalesce(value_count, 0) AS value_count
FROM described JOIN counted USING (layer, column_name) FULL JOIN declared USING (layer, column_name)
