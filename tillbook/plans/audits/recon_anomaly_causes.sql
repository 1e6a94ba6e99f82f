WITH of_orders AS (
    SELECT order_id AS RefId, count(*) AS copies,
           bool_or(order_date IS NULL) AS no_date,
           bool_or(paymentStatus <> paymentStatus_item) AS status_conflict,
           count(*) FILTER (total_tax_amount <> 0) > 0 AS taxed,
           count(*) FILTER (gofood AND discount <> 0) > 0 AS gofood_uplift,
           bool_or(gross IS NULL OR discount IS NULL) AS null_amount
    FROM described_orders
    GROUP BY order_id
),
flagged AS (
    SELECT RefId,
           copies > 1 OR RefId IN (SELECT order_id FROM pos_order_details
                                   GROUP BY order_id, order_detail_id HAVING count(*) > 1)
               AS repeated_rows,
           no_date,
           RefId NOT IN (SELECT i.refId FROM item_fact i) AS no_items,
           status_conflict, taxed, gofood_uplift, null_amount,
           RefId IN (SELECT order_id FROM dropped_lines WHERE amount <> 0
                     UNION SELECT order_id FROM unallocated_charges) AS lost_money,
           RefId IN (SELECT i.refId FROM item_fact i JOIN master_coverage USING (sic)
                     WHERE master_rows > 1) AS master_fanout
    FROM of_orders
    WHERE RefId IN (SELECT r.RefId FROM reconciliation_report r WHERE Is_Anomaly)
)
SELECT *, NOT greatest(repeated_rows, no_date, no_items, status_conflict, taxed, gofood_uplift,
                       null_amount, lost_money, master_fanout) AS unexplained
FROM flagged
