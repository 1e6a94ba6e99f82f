SELECT 'order_fact' AS dataset, count(*) AS row_count, count(DISTINCT refId) AS order_count,
       80 AS column_count
FROM order_fact
UNION ALL
SELECT 'item_fact', count(*), count(DISTINCT refId), 95 FROM item_fact
UNION ALL
SELECT 'reconciliation_report', count(*), count(DISTINCT RefId), 17 FROM reconciliation_report
UNION ALL
SELECT 'extract_orders', count(*), count(DISTINCT order_id), 29 FROM extract_orders
UNION ALL
SELECT 'extract_order_details', count(*), count(DISTINCT order_id), 20 FROM extract_order_details
UNION ALL
SELECT 'extract_reconciliation', count(*), count(DISTINCT RefId), 17 FROM extract_reconciliation
