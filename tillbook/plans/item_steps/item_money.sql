SELECT order_id, sku, product_name, items_quantity, items_total, items_subTotal, items_tax,
       items_taxCode, items_discount, items_unitPrice
FROM described_items
