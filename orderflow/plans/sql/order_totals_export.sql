SELECT row_number() OVER (ORDER BY order_id) AS row_no, * FROM order_totals ORDER BY order_id
