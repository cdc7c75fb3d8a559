SELECT
    to_timestamp(floor(epoch(event_timestamp) / 3600) * 3600) AS window_start, count(*) AS item_events,
    sum(quantity)::BIGINT AS units, sum(line_amount)::DECIMAL(22, 2) AS revenue
FROM first_items
WHERE event_timestamp IS NOT NULL
GROUP BY window_start
