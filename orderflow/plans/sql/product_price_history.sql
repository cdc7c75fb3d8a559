WITH changes AS (
    SELECT
        *,
        unit_price IS DISTINCT FROM
            lag(unit_price) OVER (PARTITION BY product_id ORDER BY event_timestamp, event_id) AS is_change
    FROM first_items
    WHERE product_id IS NOT NULL AND unit_price IS NOT NULL AND event_timestamp IS NOT NULL
),
runs AS (
    SELECT
        *,
        (count(*) FILTER (is_change) OVER (PARTITION BY product_id ORDER BY event_timestamp, event_id))::INTEGER
            AS version
    FROM changes
)
SELECT
    product_id, version, unit_price, min(event_timestamp) AS valid_from,
    lead(min(event_timestamp)) OVER (PARTITION BY product_id ORDER BY version) AS valid_to,
    count(*) AS item_events
FROM runs
GROUP BY product_id, version, unit_price
