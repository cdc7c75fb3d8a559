SELECT * FROM silver_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY processing_timestamp) = 1
