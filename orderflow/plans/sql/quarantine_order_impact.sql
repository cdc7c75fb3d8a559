WITH stuck AS (
    SELECT
        order_id, count(DISTINCT event_id) AS stuck_events,
        count(DISTINCT event_id) FILTER (event_type = 'order_item_added') AS stuck_items
    FROM quarantined_events ANTI JOIN silver_events USING (event_id)
    WHERE event_id IS NOT NULL AND order_id IS NOT NULL
    GROUP BY order_id
)
SELECT
    order_id, stuck_events, stuck_items, count(event_id) AS accepted_events,
    coalesce(sum(line_amount) FILTER (event_type = 'order_item_added'), 0)::DECIMAL(22, 2) AS accepted_amount
FROM stuck LEFT JOIN first_events USING (order_id)
GROUP BY ALL
