SELECT * FROM reconciliation_report WHERE LocalDate >= DATE '2026-03-01'
