SELECT * EXCLUDE (ingest_time, is_valid, place) FROM checked_bronze WHERE NOT is_valid
