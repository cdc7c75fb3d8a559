"""Data quality audits for the topic, the medallion layers and the warehouse."""
