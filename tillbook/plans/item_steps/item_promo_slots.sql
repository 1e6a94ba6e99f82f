SELECT order_id, sku, product_name, COLUMNS('^items_promo') FROM described_items
