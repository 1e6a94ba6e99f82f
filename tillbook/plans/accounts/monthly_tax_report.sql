WITH reported AS (
    SELECT order_id, outlet_id, localMonth, coalesce(total_tax_amount, 0) = 0 AS inclusive
    FROM described_orders
    QUALIFY count(*) OVER (PARTITION BY order_id) = 1
        AND localMonth IS NOT NULL AND paymentStatus_item = 'COMPLETED'
),
parts AS (
    SELECT order_id, items_taxCode, total_order_amount - disc_promo_amount_total AS value,
           tax_amount, tax_disc_promo, tax_amount_include
    FROM described_items
    UNION ALL BY NAME
    SELECT order_id, regexp_replace(tax_percentage::VARCHAR, '\.0$', '') AS items_taxCode,
           (total_order_amount - disc_promo_amount_total)
               * tax_percentage / nullif(100 + tax_percentage, 0) AS contained
    FROM product_items
)
SELECT outlet_id, localMonth, items_taxCode, count(DISTINCT order_id) AS order_count,
       coalesce(sum(value), 0) AS sales,
       coalesce(sum(tax_amount), 0) AS added_tax,
       coalesce(sum(contained) FILTER (inclusive), 0) AS included_tax,
       coalesce(sum(tax_disc_promo), 0) AS discount_tax,
       coalesce(sum(tax_amount_include), 0) AS bag_tax
FROM parts JOIN reported USING (order_id)
GROUP BY ALL
