"""Sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import product_sales, sales
from tillbook.operators.item_fact import item_sales
from tillbook.plans.inputs import load_facts
from tillbook.sources.raw import RawTables


def daily_outlet_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily sales per outlet, with average order value and a rolling seven-day total."""
    return sales.daily_outlet_sales(
        load_facts(spark, data_dir, output_dir).order_fact()
    )


def monthly_sales_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up sales by month, order type and outlet, with subtotals and a grand total."""
    return sales.monthly_sales_rollup(
        load_facts(spark, data_dir, output_dir).order_sales()
    )


def weekly_channel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly sales, share and growth for each delivery platform and for in-store orders."""
    return sales.weekly_channel_growth(RawTables(spark, data_dir).orders)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payment amounts by outlet, month and payment type, including split payments."""
    return sales.payment_mix(RawTables(spark, data_dir).orders)


def promo_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly usage, cost and associated sales for each discount and promotion."""
    return sales.promo_performance(RawTables(spark, data_dir).orders)


def wastage_and_staff_meals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wastage and staff meal write-offs per outlet and month, and their share of sales."""
    return sales.wastage_and_staff_meals(RawTables(spark, data_dir).orders)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and spend for customer cohorts defined by first order month."""
    return sales.customer_cohorts(RawTables(spark, data_dir).orders)


def top_products_per_outlet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top ten products by units sold per outlet and month, including bundled units."""
    facts = load_facts(spark, data_dir, output_dir)
    return product_sales.top_products_per_outlet(facts.item_sales())


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item sales by month, order type and category.

    Codes duplicated in the product master are counted once.
    """
    raw = RawTables(spark, data_dir)
    items = item_sales(raw.lines, raw.orders)
    return product_sales.category_monthly_sales(items, raw.product_master)


def variant_mix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the frequency of each size, milk, sugar level and other variant per product."""
    facts = load_facts(spark, data_dir, output_dir)
    return product_sales.variant_mix(facts.item_sales(with_variants=True))


def bundle_mix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each bundle's product mix, with the revenue and discount allocated per product."""
    facts = load_facts(spark, data_dir, output_dir)
    return product_sales.compute_bundle_mix(facts.item_sales())
