SELECT * FROM refined_bronze ANTI JOIN silver_events USING (event_id)
