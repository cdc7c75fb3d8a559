SELECT * FROM loaded_totals
