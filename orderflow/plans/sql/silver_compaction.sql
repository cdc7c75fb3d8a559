SELECT
    timezone('UTC', event_timestamp)::DATE AS event_date, count(*) AS rows_before,
    count(*) FILTER (kept) AS rows_after,
    coalesce(sum(line_amount) FILTER (kept AND event_type = 'order_item_added'), 0)::DECIMAL(22, 2)
        AS item_amount
FROM (
    SELECT *, processing_timestamp = min(processing_timestamp) OVER (PARTITION BY event_id) AS kept
    FROM silver_events
)
GROUP BY event_date
