SELECT * EXCLUDE (order_details) FROM pos_orders WHERE order_date::DATE >= DATE '2026-03-01'
