SELECT order_id, order_detail_id, parent_order_detail_id, modifier_product_sku, product_name,
       quantity, total_order_amount, tax_amount, additional_charge, bnd_factor
FROM component_pairs
