SELECT * EXCLUDE (ingest_time) FROM bronze_events
WHERE event_type IS NULL AND event_id IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL
    AND event_timestamp IS NOT NULL
