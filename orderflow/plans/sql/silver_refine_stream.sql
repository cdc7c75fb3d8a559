SELECT * EXCLUDE (place) FROM typed_bronze
QUALIFY row_number() OVER (PARTITION BY batch_id, event_id ORDER BY place) = 1
