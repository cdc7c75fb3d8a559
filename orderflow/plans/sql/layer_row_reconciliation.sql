SELECT
    batch_id, count(*) AS rows_in,
    count(DISTINCT event_id) FILTER (is_valid) AS silver_rows,
    count(*) FILTER (is_valid) - silver_rows AS valid_dropped,
    count(DISTINCT [event_id]) FILTER (NOT is_valid) AS quarantine_rows,
    count(*) FILTER (NOT is_valid) - quarantine_rows AS invalid_dropped,
    count(DISTINCT event_id) FILTER (sides = 2) AS ids_on_both_sides
FROM (SELECT *, count(DISTINCT is_valid) OVER (PARTITION BY batch_id, event_id) AS sides FROM checked_bronze)
GROUP BY batch_id
