SELECT * FROM loaded_totals WHERE order_id IN (SELECT order_id FROM gold_sums WHERE NOT is_merged)
