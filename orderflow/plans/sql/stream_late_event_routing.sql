WITH cutoffs AS (
    SELECT
        batch_id,
        max(max(event_timestamp) FILTER (event_timestamp <= processing_timestamp))
            OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 1 HOUR AS cutoff
    FROM silver_events
    GROUP BY batch_id
)
SELECT event_id, processing_timestamp, batch_id, order_id, event_timestamp, cutoff
FROM silver_events JOIN cutoffs USING (batch_id)
WHERE event_timestamp < cutoff
