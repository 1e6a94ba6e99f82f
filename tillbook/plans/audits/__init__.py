"""Diagnose reconciliation anomalies and cross-check the raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.models import anomaly_rules
from tillbook.operators import audits, causes, reconciliation
from tillbook.plans.inputs import load_facts
from tillbook.sources.raw import RawTables
from tillbook.support.scratch import materialize


def recon_item_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the item fact's unrounded reconciliation totals per completed order and day."""
    return reconciliation.aggregate_item_fact(
        load_facts(spark, data_dir, output_dir).item_sales()
    )


def recon_order_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the order fact's unrounded reconciliation totals per completed order and day."""
    return reconciliation.aggregate_order_fact(
        load_facts(spark, data_dir, output_dir).order_sales()
    )


def recon_daily_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the count and size of reconciliation failures per day and payment method."""
    facts = load_facts(spark, data_dir, output_dir)
    return reconciliation.build_daily_summary(facts.reconciliation_report())


def recon_anomaly_causes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return orders that fail reconciliation, tagged with their known causes or as unexplained."""
    return causes.filter_anomalous_orders(_build_diagnosis(spark, data_dir, output_dir))


def recon_anomaly_patterns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn rules that predict reconciliation failures, overall and where no cause is known."""
    raw = RawTables(spark, data_dir)
    features = anomaly_rules.extract_order_traits(raw.lines, raw.orders)
    return anomaly_rules.learn_anomaly_rules(
        _build_diagnosis(spark, data_dir, output_dir), features
    )


def recon_drilldown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    payment_method: str = "GoFood",
) -> DataFrame:
    """Return items and order-level differences for a payment method's discounted anomalies."""
    facts = load_facts(spark, data_dir, output_dir)
    payment_filter = col("paymentMethod1").contains(payment_method)
    report, items = facts.report_and_items(
        payment_filter, *reconciliation.DRILLDOWN_COLUMNS
    )
    return reconciliation.build_drilldown(report, items, payment_method)


def fact_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders on which the two facts disagree because their business rules differ."""
    return audits.fact_rule_differences(RawTables(spark, data_dir).orders)


def dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw lines whose amounts are missing from the item fact.

    The reason is 'no_order', 'empty_bundle', or for a modifier 'no_parent' or 'sku_mismatch'.
    """
    raw = RawTables(spark, data_dir)
    return audits.dropped_lines(raw.lines, raw.orders)


def unallocated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax and additional charges not allocated to any item ('no_lines' or 'no_weight')."""
    raw = RawTables(spark, data_dir)
    return audits.unallocated_charges(raw.lines, raw.orders)


def embedded_lines_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products embedded in an order but missing from the line table, and vice versa."""
    raw = RawTables(spark, data_dir)
    return audits.embedded_lines_check(raw.lines, raw.orders)


def payment_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payments don't match the amount due or exceed the three payment slots."""
    return audits.payment_balance_check(RawTables(spark, data_dir).orders)


def promo_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose discount or promotion totals don't match their order or line entries."""
    raw = RawTables(spark, data_dir)
    return audits.promo_totals_check(raw.lines, raw.orders)


def _build_diagnosis(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    raw = RawTables(spark, data_dir)
    facts = load_facts(spark, data_dir, output_dir)
    items = materialize(
        facts.item_sales().select(*reconciliation.ITEM_COLUMNS, "sic"), "items"
    )
    report = reconciliation.reconcile(items, facts.order_sales())
    return causes.diagnose_orders(
        report, items, raw.lines, raw.orders, raw.product_master
    )
