SELECT order_id, paid_seen, paid_seen + INTERVAL 72 HOURS AS deadline, shipped_seen
FROM order_stages
WHERE deadline < (SELECT max(processing_timestamp) FROM silver_events)
    AND (shipped_seen IS NULL OR shipped_seen > deadline)
