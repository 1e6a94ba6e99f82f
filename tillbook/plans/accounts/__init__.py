"""Accounting reports for the month-end close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import is_material
from tillbook.operators import invoices, restatement, tax
from tillbook.operators.order_fact import build_row_level_fact
from tillbook.operators.updates import apply_updates
from tillbook.sources.raw import RawTables
from tillbook.sources.warehouse import Warehouse
from tillbook.support.scratch import materialize


def monthly_tax_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish tax per outlet, month and rate, with the tax included in prices, discounts and bags.

    Duplicate and undated orders are excluded and published to ``tax_held_back_orders``.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    screened_orders = tax.screen_orders(raw.orders)
    warehouse.publish_all(
        monthly_tax_report=tax.compute_monthly_tax(
            raw.lines, raw.orders, screened_orders
        ),
        tax_held_back_orders=screened_orders.select("order_id", "reason").dropna(),
    )
    return warehouse.table("monthly_tax_report").read()


def sales_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the impact of order updates on each outlet's monthly sales, by cause.

    The changed orders are also published to ``restated_orders``.
    """
    raw = RawTables(spark, data_dir)
    updated = apply_updates(raw.orders, raw.order_updates, "order_id")
    changes = restatement.classify_order_changes(
        build_row_level_fact(raw.orders), build_row_level_fact(updated)
    )
    materialized = materialize(changes, "order-changes")
    Warehouse(spark, output_dir).publish(
        "restated_orders", materialized.filter(is_material("change"))
    )
    return restatement.compute_restated_sales(materialized)


def invoice_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and reuse in invoice numbers, which indicate orders missing from both facts."""
    raw = RawTables(spark, data_dir)
    return invoices.invoice_number_audit(raw.orders, raw.order_updates)
