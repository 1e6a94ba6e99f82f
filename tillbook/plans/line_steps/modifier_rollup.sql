SELECT order_id, parent_order_detail_id, sku,
       list_aggr(list_sort(list(DISTINCT COLUMNS('^product_name$'))), 'string_agg', ',') AS "mod_\0",
       list_aggr(list_sort(list(DISTINCT COLUMNS('^modifier_product_sku$'))), 'string_agg', ',')
           AS "mod_\0",
       sum(amounts[1]) AS mod_subtotal, sum(amounts[2]) AS mod_total_order_amount,
       sum(amounts[3]) AS mod_tax_amount, sum(amounts[4]) AS mod_additional_charge,
       sum(COLUMNS('^disc.*amount.*$')) AS "mod_\0"
FROM prorated_lines
WHERE role = 'modifier'
GROUP BY order_id, parent_order_detail_id, sku
