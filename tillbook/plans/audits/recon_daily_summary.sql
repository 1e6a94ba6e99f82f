SELECT LocalDate, paymentMethod1, count(*) AS checked_count,
       count(*) FILTER (Is_Anomaly) AS anomaly_count, anomaly_count / checked_count AS anomaly_rate,
       count(*) FILTER (Item_SubTotal IS NULL) AS no_items_count,
       sum(abs(SubTotal_Difference)) AS subtotal_gap, sum(abs(Discount_Difference)) AS discount_gap,
       sum(abs(Total_Difference)) AS total_gap, sum(abs(Tax_Difference)) AS tax_gap
FROM reconciliation_report
GROUP BY LocalDate, paymentMethod1
