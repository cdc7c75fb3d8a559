SELECT
    'bronze' AS layer, (SELECT count(*) FROM bronze_events) AS row_count,
    string_agg(column_name, ',') AS column_names
FROM (DESCRIBE bronze_events)
UNION ALL
SELECT 'silver', (SELECT count(*) FROM silver_events), string_agg(column_name, ',')
FROM (DESCRIBE silver_events)
UNION ALL
SELECT 'quarantine', (SELECT count(*) FROM quarantined_events), string_agg(column_name, ',')
FROM (DESCRIBE quarantined_events)
