SELECT * FROM refined_bronze
