SELECT
    * EXCLUDE (ingest_time, reasons, is_valid, place),
    CASE
        WHEN is_valid THEN 'valid'
        WHEN event_type IS NULL AND reasons = 'bad_event_type' THEN 'undecided'
        ELSE 'invalid'
    END AS verdict
FROM checked_bronze
