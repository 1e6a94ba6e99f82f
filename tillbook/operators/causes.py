"""Attribute reconciliation anomalies to known root causes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from tillbook.functions import order_rules
from tillbook.operators import audits
from tillbook.operators.products import count_listings
from tillbook.support.joins import attach, bloom_filter, union_by_name
from tillbook.support.scratch import materialize
from tillbook.support.skew import key_hash

CAUSES = (
    "repeated_rows",
    "no_date",
    "no_items",
    "status_conflict",
    "taxed",
    "gofood_uplift",
    "null_amount",
    "lost_money",
    "master_fanout",
)


def diagnose_orders(
    report: DataFrame,
    item_fact: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    product_master: DataFrame,
) -> DataFrame:
    """Return each reported order with ``anomalous``, cause flags, and ``unexplained`` if none apply.

    Evidence rows from each source are unioned and combined in a single aggregation.
    """
    evidence = union_by_name(
        report.select(
            col("RefId").alias("order_id"), col("Is_Anomaly").alias("anomalous")
        ),
        _build_order_evidence(orders),
        _build_line_evidence(lines, orders),
        attach(item_fact, count_listings(product_master), "sic").select(
            col("refId").alias("order_id"),
            lit(True).alias("is_item"),
            (col("master_rows") > 1).alias("master_fanout"),
        ),
    )
    flags = {cause: count_if(cause) > 0 for cause in CAUSES}
    flags["repeated_rows"] |= count("is_order") > 1
    flags["no_items"] = count("is_item") == 0
    return (
        evidence.groupBy(col("order_id").alias("RefId"))
        .agg(
            F.max("anomalous").alias("anomalous"),
            *(flag.alias(cause) for cause, flag in flags.items()),
        )
        .dropna(subset="anomalous")
        .withColumn("unexplained", ~greatest(*CAUSES))
    )


def filter_anomalous_orders(diagnosis: DataFrame) -> DataFrame:
    """Filter the output of ``diagnose_orders`` to anomalous orders."""
    return diagnosis.filter("anomalous").drop("anomalous")


def _build_order_evidence(orders: DataFrame) -> DataFrame:
    reductions = order_rules.stated_reductions()
    has_status_conflict = (
        order_rules.is_cancelled() != order_rules.is_cancelled_or_refunded()
    )
    return orders.select(
        "order_id",
        lit(True).alias("is_order"),
        col("order_date").isNull().alias("no_date"),
        has_status_conflict.alias("status_conflict"),
        (col("total_tax_amount") != 0).alias("taxed"),
        (order_rules.is_gofood() & (reductions != 0)).alias("gofood_uplift"),
        (order_rules.gross_amount().isNull() | reductions.isNull()).alias(
            "null_amount"
        ),
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Find duplicate line ids per order, comparing full keys only where the short hash repeats."""
    line_keys = ("order_id", "order_detail_id")
    hashed = lines.select(*line_keys, key_hash(*line_keys).alias("hash"))
    duplicate_hashes = (
        hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    candidates = bloom_filter(hashed, materialize(duplicate_hashes, "repeated-hashes"))
    return candidates.groupBy(*line_keys).count().filter(col("count") > 1)


def _build_line_evidence(lines: DataFrame, orders: DataFrame) -> DataFrame:
    orders_with_dropped_amounts = union_by_name(
        audits.dropped_lines(lines, orders)
        .filter(col("amount") != 0)
        .select("order_id"),
        audits.unallocated_charges(lines, orders).select("order_id"),
    )
    return union_by_name(
        _find_duplicate_lines(lines).select(
            "order_id", lit(True).alias("repeated_rows")
        ),
        orders_with_dropped_amounts.withColumn("lost_money", lit(True)),
    )
