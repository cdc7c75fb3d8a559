SELECT DISTINCT if(is_valid, 'silver', 'quarantine') AS destination, batch_id, event_id FROM checked_bronze
