"""Data sources and sinks: topics, folders and tables."""
