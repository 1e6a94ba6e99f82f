SELECT order_id, order_detail_id, COLUMNS('^disc_promo_amount') FROM parsed_lines
