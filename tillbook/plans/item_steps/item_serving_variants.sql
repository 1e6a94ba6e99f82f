SELECT order_id, sku, mod_product_name, variantAvailablein, variantIce, variantSize
FROM described_items
