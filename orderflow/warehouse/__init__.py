"""Running order totals, and the loader that merges Gold batches into them exactly once."""
