"""Load, validate and update the warehouse tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import backfill, loading, merging, refreshing
from tillbook.operators.history import build_status_history
from tillbook.plans.inputs import DEFAULT_START
from tillbook.sources.raw import RawTables
from tillbook.sources.warehouse import Warehouse

# Columns returned by the fact refresh jobs.
_ORDER_SUMMARY_COLUMNS = (
    "refId",
    "storeId",
    "localDate",
    "paymentMethod",
    "orderStatus",
    "paymentStatus",
    "subTotal",
    "discount",
    "total",
    "tax",
    "nettSales",
    "items_qty",
    "food_qty",
)
_ITEM_SUMMARY_COLUMNS = (
    "refId",
    "localDate",
    "paymentStatus",
    "sic",
    "globalProductName",
    "bundleItemId",
    "promoName1",
    "variantSize",
    "items_quantity",
    "items_subTotal",
    "items_discount",
    "items_total",
    "items_tax",
)


def feed_load_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load POS messages as typed orders, and return each message's load status.

    Each order's latest valid message is 'loaded' and its earlier ones are 'superseded'. A message
    that is 'unreadable', or has 'no_order_id', a 'bad_date' or a 'bad_amount', is quarantined.
    """
    return loading.load_feed_orders(
        RawTables(spark, data_dir).feed, Warehouse(spark, output_dir)
    )


def feed_load_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the lines nested in loaded POS messages, and quarantine those without an ID."""
    return loading.load_feed_lines(
        RawTables(spark, data_dir).feed, Warehouse(spark, output_dir)
    )


def validate_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report rule violations per order, and split the orders into clean and quarantined."""
    return loading.validate_orders(
        RawTables(spark, data_dir).orders, Warehouse(spark, output_dir)
    )


def validate_order_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report rule violations per line, and split the lines into clean and quarantined."""
    raw = RawTables(spark, data_dir)
    return loading.validate_lines(raw.lines, raw.orders, Warehouse(spark, output_dir))


def orders_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late orders, refunds, edits and deletions into the orders table, and return it."""
    raw = RawTables(spark, data_dir)
    table = Warehouse(spark, output_dir).table("orders")
    return merging.load_and_upsert(table, raw.orders, raw.order_updates)


def order_details_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge added, corrected and voided lines into the order details table, and return it."""
    raw = RawTables(spark, data_dir)
    table = Warehouse(spark, output_dir).table("order_details")
    return merging.load_and_upsert(table, raw.lines, raw.line_updates)


def order_fact_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the published order fact, recomputing only the orders that changed."""
    fact = refreshing.refresh_order_fact(
        RawTables(spark, data_dir), Warehouse(spark, output_dir)
    )
    return fact.select(*_ORDER_SUMMARY_COLUMNS)


def item_fact_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the published item fact, replacing all items of each affected order."""
    fact = refreshing.refresh_item_fact(
        RawTables(spark, data_dir), Warehouse(spark, output_dir)
    )
    return fact.select(*_ITEM_SUMMARY_COLUMNS)


def reconciliation_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the published report, and return the anomalies opened, resolved or withdrawn."""
    raw = RawTables(spark, data_dir)
    return refreshing.refresh_reconciliation(raw, Warehouse(spark, output_dir))


def order_fact_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = DEFAULT_START,
) -> DataFrame:
    """Backfill the order fact from ``start`` onward, and return daily totals for the full table."""
    raw = RawTables(spark, data_dir)
    fact = backfill.backfill_order_fact(raw, Warehouse(spark, output_dir), start)
    return backfill.daily_totals(fact, start)


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 order status history, used to date cancellations and refunds."""
    history = build_status_history(RawTables(spark, data_dir).order_updates)
    return Warehouse(spark, output_dir).publish("order_status_history", history)
