"""Structured Streaming jobs for the Bronze, Silver and Gold layers, live views and monitoring."""
