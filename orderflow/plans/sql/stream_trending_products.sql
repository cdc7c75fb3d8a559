SELECT
    window_start, product_id, count(*) AS item_events,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id))::INTEGER AS trend_rank
FROM (
    SELECT
        product_id,
        to_timestamp((floor(epoch(event_timestamp) / 21600) - unnest([0, 1, 2, 3])) * 21600) AS window_start
    FROM first_items
    WHERE product_id IS NOT NULL AND event_timestamp IS NOT NULL
)
GROUP BY window_start, product_id
QUALIFY trend_rank <= 5
