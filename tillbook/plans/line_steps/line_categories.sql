SELECT order_id, order_detail_id, sku, sku[:7] AS sic, sic_category_1, m.sic IS NOT NULL AS in_master
FROM pos_order_details
LEFT JOIN product_master m ON m.country = 'ID' AND m.sic = sku[:7]
WHERE product_modifier_id IS NULL
