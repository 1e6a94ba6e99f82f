SELECT order_detail_id, order_id, parent_order_detail_id, product_modifier_id, modifier_product_sku,
       sku, product_id, product_name, product_generic_name, quantity, base_price,
       total_order_amount, subtotal, additional_charge, tax_amount, tax_percentage,
       discount_amount, discount_order_amount, discounts, promotions
FROM prorated_lines
