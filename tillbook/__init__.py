"""Point-of-sale reporting on Spark: order and item facts, their reconciliation, and reports."""
