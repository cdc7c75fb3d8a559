WITH reached AS (
    SELECT order_id, stage, place, count(*) AS events, min(event_timestamp) AS reached_at
    FROM first_events JOIN life_cycle ON event_type = stage
    GROUP BY ALL
)
SELECT order_id, stage, 'missing' AS violation
FROM (
    SELECT order_id, earlier.stage FROM reached JOIN life_cycle AS earlier ON earlier.place < reached.place
    EXCEPT
    SELECT order_id, stage FROM reached
)
UNION
SELECT order_id, stage, 'repeated' FROM reached WHERE events > 1 AND stage <> 'order_item_added'
UNION
SELECT order_id, later.stage, 'too_early'
FROM reached AS later JOIN reached AS earlier USING (order_id)
WHERE earlier.place < later.place AND later.reached_at < earlier.reached_at
