SELECT * EXCLUDE (batch_id, place) FROM typed_bronze
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY place) = 1
