WITH profiled AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE bronze_events)
    WHERE column_name NOT IN ('batch_id', 'ingest_time')
),
cells AS (
    SELECT column_name, cell, count(cell) OVER (PARTITION BY column_name, cell) AS equal_cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        event_id, event_type, order_id, customer_id, product_id, quantity, unit_price, event_timestamp
    ))
)
SELECT
    column_name, count(equal_cells) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
    coalesce(max(equal_cells), 0) AS top_count,
    if(is_text, count(*) FILTER (trim(cell, ' ') = ''), NULL) AS blank_count,
    if(is_text, max(length(cell)), NULL)::INTEGER AS max_length
FROM profiled LEFT JOIN cells USING (column_name)
GROUP BY column_name, is_text
