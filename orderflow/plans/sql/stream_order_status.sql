SELECT
    order_id, stage AS status, min(event_timestamp) AS status_since,
    (sum(count(*)) OVER (PARTITION BY order_id))::BIGINT AS event_count
FROM first_events JOIN life_cycle ON event_type = stage
GROUP BY order_id, stage, place
QUALIFY place = max(place) OVER (PARTITION BY order_id)
