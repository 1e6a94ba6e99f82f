"""Reconcile item totals against order totals for completed orders."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from tillbook.functions.money import is_material, coalesce_zero, round_to_cents
from tillbook.functions.order_rules import is_completed
from tillbook.support.joins import attach

# Values of the report's Match_Status column.
ANOMALY = "❌ Anomaly"
MATCHED = "✅ Matched"

# Maps each reconciled measure to its (item fact column, order fact column).
MEASURES = {
    "SubTotal": ("items_subTotal", "subTotal"),
    "Discount": ("items_discount", "discount"),
    "Total": ("items_total", "total"),
    "Tax": ("items_tax", "tax"),
}
DIFFERENCE_COLUMNS = tuple(f"{measure}_Difference" for measure in MEASURES)

# Item fact columns required for reconciliation.
ITEM_COLUMNS = (
    "refId",
    "localDate",
    "paymentStatus",
    *(item_col for item_col, _ in MEASURES.values()),
)

# Item fact columns included in the drill-down.
DRILLDOWN_COLUMNS = (
    "refId",
    "localDate",
    "sic",
    "globalProductName",
    "bundleItemId",
    "items_promoName1",
    "items_discount",
    "items_tax",
    "items_total",
)


def aggregate_item_fact(item_fact: DataFrame) -> DataFrame:
    """Sum the item fact's measures per completed order and day."""
    sums = (
        F.sum(column).alias(f"Item_{name}") for name, (column, _) in MEASURES.items()
    )
    return _aggregate_completed_orders(item_fact, *sums)


def aggregate_order_fact(order_fact: DataFrame) -> DataFrame:
    """Aggregate the order fact's payment method and measures per completed order and day."""
    sums = (
        F.sum(column).alias(f"Order_{name}") for name, (_, column) in MEASURES.items()
    )
    return _aggregate_completed_orders(
        order_fact, F.max("paymentMethod1").alias("paymentMethod1"), *sums
    )


def reconcile(item_fact: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Return one row per order and day in either fact, with both totals and their differences.

    Null dates never match in the join, so an undated order gets a separate row for each side.
    The match status is determined before rounding.
    """
    joined = aggregate_item_fact(item_fact).join(
        aggregate_order_fact(order_fact), ["RefId", "LocalDate"], "full"
    )
    differences = {
        name: coalesce_zero(f"Item_{name}") - coalesce_zero(f"Order_{name}")
        for name in MEASURES
    }
    is_anomaly = reduce(or_, map(is_material, differences.values()))
    amounts = []
    for name, difference in differences.items():
        amounts += [
            round_to_cents(column).alias(column)
            for column in (f"Item_{name}", f"Order_{name}")
        ]
        amounts.append(round_to_cents(difference).alias(f"{name}_Difference"))
    return joined.select(
        when(is_anomaly, ANOMALY).otherwise(MATCHED).alias("Match_Status"),
        "RefId",
        "LocalDate",
        "paymentMethod1",
        *amounts,
        is_anomaly.alias("Is_Anomaly"),
    )


def build_daily_summary(report: DataFrame) -> DataFrame:
    """Summarize anomalies per day and payment method.

    Differences are summed as absolute values so that opposite errors don't cancel out.
    """
    return report.groupBy("LocalDate", "paymentMethod1").agg(
        count("*").alias("checked_count"),
        count_if("Is_Anomaly").alias("anomaly_count"),
        (count_if("Is_Anomaly") / count("*")).alias("anomaly_rate"),
        count_if(col("Item_SubTotal").isNull()).alias("no_items_count"),
        *(
            F.sum(F.abs(f"{name}_Difference")).alias(f"{name.lower()}_gap")
            for name in MEASURES
        ),
    )


def build_drilldown(
    report: DataFrame, item_fact: DataFrame, payment_method: str
) -> DataFrame:
    """Return items of discounted, anomalous orders whose payment method contains the given text."""
    context_cols = ("Order_Discount", "Discount_Difference", "Total_Difference")
    anomalous_orders = report.filter(
        col("Is_Anomaly")
        & (col("Item_Discount") > 0)
        & col("paymentMethod1").contains(payment_method)
    ).select("RefId", "LocalDate", "Item_Discount", *context_cols)
    items = attach(
        item_fact.filter(is_completed()),
        anomalous_orders,
        "RefId",
        "LocalDate",
        how="inner",
    )
    discount_share = try_divide("items_discount", "Item_Discount").alias(
        "discount_share"
    )
    return items.select(*DRILLDOWN_COLUMNS, discount_share, *context_cols)


def find_state_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return orders whose state ('anomaly', 'matched' or 'absent') differs between two reports."""
    states = _get_order_states(before, "before").join(
        _get_order_states(after, "after"), "RefId", "full"
    )
    return (
        states.fillna("absent", ["state_before", "state_after"])
        .filter(col("state_before") != col("state_after"))
        .select("RefId", "state_before", "state_after", "gap_before", "gap_after")
    )


def _aggregate_completed_orders(fact: DataFrame, *aggregates: Column) -> DataFrame:
    keys = col("refId").alias("RefId"), col("localDate").alias("LocalDate")
    return fact.filter(is_completed()).groupBy(*keys).agg(*aggregates)


def _get_order_states(report: DataFrame, version: str) -> DataFrame:
    return report.groupBy("RefId").agg(
        when(F.max("Is_Anomaly"), "anomaly")
        .otherwise("matched")
        .alias(f"state_{version}"),
        F.sum(F.abs("Total_Difference")).alias(f"gap_{version}"),
    )
