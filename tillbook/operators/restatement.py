"""Break down changes in each outlet's monthly sales between two versions of the order fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tillbook.functions.money import is_material, sum_or_zero, round_to_cents
from tillbook.functions.order_rules import is_completed
from tillbook.support.joins import union_by_name

CAUSES = ("late", "deleted", "moved", "status", "edit")

_GROUP_KEYS = ("storeId", "localMonth")


def classify_order_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare completed totals per order, outlet and month; assign the first matching ``cause``."""
    versions = {"before": before, "after": after}
    combined = union_by_name(
        *(
            fact.select(
                "refId",
                *_GROUP_KEYS,
                "total",
                "paymentStatus",
                lit(name).alias("version"),
            )
            for name, fact in versions.items()
        )
    )
    aggregates = []
    for name in versions:
        in_version = col("version") == name
        aggregates += [
            F.max(in_version).alias(f"here_{name}"),
            F.max(in_version & is_completed()).alias(f"completed_{name}"),
            sum_or_zero(when(in_version & is_completed(), col("total"))).alias(
                f"amount_{name}"
            ),
        ]
    # The window runs after aggregation, so each partition has only one row per outlet and month.
    order_window = Window.partitionBy("refId")
    cause = (
        when(~F.max("here_before").over(order_window), "late")
        .when(~F.max("here_after").over(order_window), "deleted")
        .when(col("here_before") != col("here_after"), "moved")
        .when(col("completed_before") != col("completed_after"), "status")
        .otherwise("edit")
    )
    change = (col("amount_after") - col("amount_before")).alias("change")
    return (
        combined.groupBy("refId", *_GROUP_KEYS)
        .agg(*aggregates)
        .select(
            "refId",
            *_GROUP_KEYS,
            cause.alias("cause"),
            "amount_before",
            "amount_after",
            change,
        )
    )


def compute_restated_sales(changes: DataFrame) -> DataFrame:
    """Return the totals before and after, and the change by cause, per outlet and month.

    ``changes`` is the output of ``classify_order_changes``.
    """
    by_cause = {cause: when(col("cause") == cause, col("change")) for cause in CAUSES}
    return changes.groupBy(*_GROUP_KEYS).agg(
        round_to_cents(F.sum("amount_before")).alias("total_before"),
        *(
            round_to_cents(sum_or_zero(change)).alias(f"{cause}_change")
            for cause, change in by_cause.items()
        ),
        round_to_cents(F.sum("amount_after")).alias("total_after"),
        count_if(is_material("change")).alias("changed_count"),
    )
