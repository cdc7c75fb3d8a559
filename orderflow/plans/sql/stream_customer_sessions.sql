WITH actions AS (
    SELECT
        *,
        event_timestamp - INTERVAL 30 MINUTES
            > lag(event_timestamp) OVER (PARTITION BY customer_id ORDER BY event_timestamp) AS after_silence
    FROM first_events
    WHERE event_type IN ('order_created', 'order_item_added', 'payment_completed')
        AND event_timestamp IS NOT NULL
)
SELECT
    customer_id, min(event_timestamp) AS session_start, max(event_timestamp) AS last_event_at,
    count(*) AS event_count,
    coalesce(sum(line_amount) FILTER (event_type = 'order_item_added'), 0)::DECIMAL(22, 2) AS amount
FROM (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY customer_id ORDER BY event_timestamp) AS visit
    FROM actions
)
GROUP BY customer_id, visit
