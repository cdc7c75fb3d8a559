"""Spark pipeline that loads order events from a message topic into a warehouse."""
