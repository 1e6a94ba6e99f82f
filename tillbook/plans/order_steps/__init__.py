"""Order-level transformations of the fact tables, exposed as standalone queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import orders, promotions
from tillbook.sources.raw import RawTables


def order_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the identifier, customer, store and calendar columns for each order row."""
    return orders.build_order_header(RawTables(spark, data_dir).orders)


def order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each order row's three payment slots and its reporting payment method.

    A delivery platform overrides the first payment's type. Wastage and staff meals are reported as
    such, regardless of how they were entered in the POS.
    """
    return orders.order_payments(RawTables(spark, data_dir).orders)


def order_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order row's delivery method, order type and payment status for both facts."""
    return orders.classify_orders(RawTables(spark, data_dir).orders)


def order_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order row's amounts for the order fact, grossing up GoFood discounts by 11%."""
    return orders.order_money(RawTables(spark, data_dir).orders)


def order_money_item_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order row's amounts for the item fact, with GoFood discounts from its lists."""
    return orders.compute_order_amounts_item_form(RawTables(spark, data_dir).orders)


def embedded_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the line array embedded in each order row into one row per element."""
    return orders.explode_embedded_lines(
        RawTables(spark, data_dir).orders, "order_detail_id", "product_type"
    )


def order_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items and food items listed on each order."""
    return orders.order_item_counts(RawTables(spark, data_dir).orders)


def order_promo_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's first three discounts or promotions, and the total across all entries."""
    return promotions.build_order_promo_slots(RawTables(spark, data_dir).orders)
