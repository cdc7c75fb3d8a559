SELECT 'before' AS reading, order_id, customer_id, total_items, total_amount FROM order_totals
UNION ALL
SELECT 'after', order_id, customer_id, total_items, total_amount FROM loaded_totals
