-- Plain items and bundle items, with their role and their parsed lists.
WITH plain AS (
    SELECT p.*, mod_product_name, mod_modifier_product_sku,
           [*COLUMNS('^mod_.*(subtotal|amount|charge)')] AS extra
    FROM prorated_lines p
    LEFT JOIN modifier_rollup m
        ON m.order_id = p.order_id AND m.parent_order_detail_id = p.order_detail_id AND m.sku = p.sku
    WHERE p.role = 'plain'
),
bundled AS (
    SELECT b.* REPLACE (
               coalesce(c.product_name, b.product_name) AS product_name,
               coalesce(c.modifier_product_sku, b.sku) AS sku,
               coalesce(c.quantity, b.quantity) AS quantity,
               [amount * c.bnd_factor FOR amount IN b.amounts] AS amounts,
               to_json(b.merged_promotions)::VARCHAR AS promotions,
               b.merged_promotions AS promotion_list),
           b.product_id AS bundle_product_id, b.product_name AS mod_product_name,
           c.modifier_product_sku AS mod_modifier_product_sku, c.amounts AS extra
    FROM prorated_lines b
    LEFT JOIN component_pairs c ON c.parent_order_detail_id = b.order_detail_id
    WHERE b.role = 'bundle'
),
added AS (
    SELECT *, list_transform(amounts, lambda x, i: list_sum([0, x, extra[i]])) AS sums
    FROM (FROM plain UNION ALL BY NAME FROM bundled)
)
SELECT role, discount_list, promotion_list,
       order_id, product_id, bundle_product_id, product_name, product_generic_name,
       mod_product_name, mod_modifier_product_sku, sku, quantity,
       sums[1] AS subtotal, sums[2] AS total_order_amount, sums[3] AS tax_amount,
       sums[4] AS additional_charge, sums[5] AS discount_amount, sums[6] AS discount_order_amount,
       sums[7] AS disc_promo_amount_1, sums[8] AS disc_promo_amount_2,
       sums[9] AS disc_promo_amount_3, sums[10] AS disc_promo_amount_total,
       tax_percentage, base_price, promotions AS i_promotions, discounts AS i_discounts
FROM added
