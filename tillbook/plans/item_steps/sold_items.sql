SELECT order_id, product_id, product_name, product_generic_name, mod_product_name, sku, quantity,
       subtotal, total_order_amount, tax_amount, tax_amount_include, additional_charge,
       discount_amount, discount_order_amount, disc_promo_amount_total, tax_disc_promo,
       COLUMNS('^disc_promo_amount_\d'), tax_percentage, base_price, i_promotions, i_discounts,
       mod_modifier_product_sku, bundle_product_id
FROM described_items
