"""Streaming queries that process all available raw data and return their sink table.

Rerunning a query with the same ``output_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.reconciliation import DIFFERENCE_COLUMNS
from tillbook.sources.raw import FEED, LINES, ORDER_UPDATES, ORDERS, RawTables
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import aggregates, facts
from tillbook.streaming.running import run_available_now
from tillbook.streaming.sinks import upsert_aggregate
from tillbook.streaming.sources import read_backlogs

# Columns returned by the streaming fact jobs.
_ORDER_SUMMARY_COLUMNS = (
    "refId",
    "message_id",
    "storeId",
    "localDate",
    "localWeek",
    "paymentMethod1",
    "paymentMethod",
    "orderType",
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
    "variantSize",
    "variantMilkType",
    "items_quantity",
    "items_subTotal",
    "items_discount",
    "items_total",
    "items_tax",
)


def stream_order_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the order fact from POS messages, handling redeliveries and resent orders."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    (messages,) = read_backlogs(raw, warehouse, FEED)
    run_available_now(spark, facts.maintain_order_fact(messages, warehouse))
    return warehouse.table("live_order_fact").read().select(*_ORDER_SUMMARY_COLUMNS)


def stream_item_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the item fact from separate order and line streams."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    orders, lines = read_backlogs(raw, warehouse, ORDERS, LINES)
    run_available_now(
        spark, facts.maintain_item_fact(orders, lines, raw.product_master, warehouse)
    )
    return warehouse.table("live_item_fact").read().select(*_ITEM_SUMMARY_COLUMNS)


def stream_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track orders that fail reconciliation, removing those resolved by late-arriving rows."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    orders, lines = read_backlogs(raw, warehouse, ORDERS, LINES)
    run_available_now(
        spark, facts.maintain_anomalies(orders, lines, raw.product_master, warehouse)
    )
    anomalies = warehouse.table("live_anomalies").read()
    return anomalies.select("RefId", "LocalDate", "paymentMethod1", *DIFFERENCE_COLUMNS)


def stream_order_line_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track which orders are complete and which are still missing their order row or lines."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    orders, lines = read_backlogs(raw, warehouse, ORDERS, LINES)
    completeness = aggregates.aggregate_order_completeness(orders, lines)
    return _catch_up_and_read(completeness, warehouse, "live_order_completeness")


def stream_hourly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly outlet sales, handling late or duplicate orders from offline terminals."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    hourly_sales = aggregates.aggregate_hourly_sales(
        *read_backlogs(raw, warehouse, ORDERS)
    )
    return _catch_up_and_read(hourly_sales, warehouse, "live_hourly_sales")


def stream_order_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each order's latest status, handling redelivered and out-of-order updates."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    order_states = aggregates.aggregate_order_state(
        *read_backlogs(raw, warehouse, ORDER_UPDATES)
    )
    return _catch_up_and_read(order_states, warehouse, "live_order_state")


def _catch_up_and_read(
    aggregate: aggregates.IncrementalAggregate, warehouse: Warehouse, name: str
) -> DataFrame:
    run_available_now(warehouse.spark, upsert_aggregate(aggregate, warehouse, name))
    return warehouse.table(name).read()
