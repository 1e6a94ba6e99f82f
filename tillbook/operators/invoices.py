"""Detect gaps and reuse in invoice numbering, which reveal orders missing from the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    regexp_extract,
    spark_partition_id,
)

from tillbook.support.joins import attach, union_by_name
from tillbook.support.scratch import materialize

# Captures the series prefix and a trailing number, limited to 18 digits to fit a bigint.
_INVOICE_NUMBER_PATTERN = r"(?s)\A(.*?)([0-9]{1,18})\z"


def invoice_number_audit(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each 'gap' between a series' used numbers and each number 'reused' across orders.

    ``late_count`` is how many of a gap's numbers arrived late in ``updates``.
    """
    reference = col("order_reference")
    numbers = (
        union_by_name(
            orders.select("order_reference", "order_id"),
            updates.select("order_reference"),
        )
        .filter(reference.rlike(r"[0-9]\z"))
        .groupBy(
            regexp_extract(reference, _INVOICE_NUMBER_PATTERN, 1).alias("series"),
            regexp_extract(reference, _INVOICE_NUMBER_PATTERN, 2)
            .cast("bigint")
            .alias("number"),
        )
        .agg(count_distinct("order_id").alias("order_count"))
        .withColumn("used", expr("if(order_count > 0, number, NULL)"))
    )
    partitioned = numbers.repartitionByRange("series", "number")
    materialized = materialize(
        partitioned.withColumn("stretch", spark_partition_id()), "invoice-numbers"
    )
    gaps = (
        _with_previous_number(materialized)
        .groupBy("series", "previous")
        .agg(F.min("used").alias("next"), expr("count_if(used IS NULL) AS late_count"))
        .filter("next > previous + 1")
        .selectExpr("series", "'gap'", "previous + 1", "next - 1", "0", "late_count")
    )
    reused = materialized.filter("order_count > 1").selectExpr(
        "series", "'reused'", "number", "number", "order_count", "0"
    )
    return gaps.union(reused).toDF(
        "series", "finding", "first_number", "last_number", "order_count", "late_count"
    )


def _with_previous_number(numbers: DataFrame) -> DataFrame:
    """Add ``previous``, the closest preceding used number in the same series.

    One series may hold all invoices, so the window runs per range partition (``stretch``) to avoid
    skew. A second window, over one row per partition, carries the last used number forward.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    partition_window = (
        Window.partitionBy("series", "stretch")
        .orderBy("number")
        .rowsBetween(*preceding_frame)
    )
    series_window = (
        Window.partitionBy("series").orderBy("stretch").rowsBetween(*preceding_frame)
    )
    carried_forward = (
        numbers.groupBy("series", "stretch")
        .agg(F.max("used").alias("last"))
        .select(
            "series", "stretch", F.max("last").over(series_window).alias("inherited")
        )
    )
    previous = coalesce(F.max("used").over(partition_window), "inherited")
    return attach(numbers, carried_forward, "series", "stretch", hot={}).withColumn(
        "previous", previous
    )
