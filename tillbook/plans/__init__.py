"""Query entry points: each takes a SparkSession and the raw data directory and returns a DataFrame.

Queries that read or write published tables also accept ``output_dir``. If it is omitted, output is
written to a new directory under ``spark.checkpoint.dir``.
"""
