SELECT
    timezone('UTC', created_at)::DATE AS created_date, count(*) AS created,
    count(*) FILTER (list_has_all(types, steps[:1])) AS with_items,
    count(*) FILTER (list_has_all(types, steps[:2])) AS paid,
    count(*) FILTER (list_has_all(types, steps[:3])) AS shipped,
    count(*) FILTER (list_has_all(types, steps)) AS delivered,
    delivered / created AS delivered_rate
FROM (
    SELECT *, ['order_item_added', 'payment_completed', 'order_shipped', 'order_delivered'] AS steps
    FROM order_stages
)
WHERE created_at IS NOT NULL
GROUP BY created_date
