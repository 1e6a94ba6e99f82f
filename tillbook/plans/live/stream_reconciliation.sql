SELECT RefId, LocalDate, paymentMethod1, COLUMNS('_Difference$')
FROM reconciliation_report
WHERE Is_Anomaly
