SELECT l.* FROM pos_order_details l JOIN extract_orders USING (order_id)
