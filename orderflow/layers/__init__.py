"""Transformations for each layer, applicable to both full tables and micro-batches."""
