"""Order and item facts, reconciliation, extracts, and the pipeline that publishes them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, spark_partition_id

from tillbook.jobs.reporting import Publisher, run_reporting
from tillbook.plans.inputs import DEFAULT_START, load_facts
from tillbook.sources.raw import RawTables
from tillbook.sources.warehouse import Warehouse


def order_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the order fact: each order row in the published 80-column schema, newest first."""
    return _sort_newest_first(load_facts(spark, data_dir, output_dir).order_fact())


def item_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the item fact: each sold item in the published 95-column schema, newest first."""
    return _sort_newest_first(load_facts(spark, data_dir, output_dir).item_fact())


def reconciliation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish both facts, reconcile them per order and day, and publish the report.

    An order is an anomaly if its item-level subtotal, discount, total or tax differs from the
    order-level value. Rows are sorted by date descending.
    """
    report = _publisher(spark, data_dir, output_dir).reconciliation_report()
    return report.orderBy(desc("LocalDate"), "RefId")


def extract_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = DEFAULT_START,
) -> DataFrame:
    """Export the raw orders placed on or after ``start``, without their embedded line arrays."""
    return _publisher(spark, data_dir, output_dir).extract_orders(start)


def extract_order_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = DEFAULT_START,
) -> DataFrame:
    """Export the raw lines of the orders placed on or after ``start``."""
    return _publisher(spark, data_dir, output_dir).extract_order_details(start)


def extract_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = DEFAULT_START,
) -> DataFrame:
    """Export the published reconciliation report for dates on or after ``start``.

    The report is published first only if it is missing or was built from different raw inputs.
    """
    publisher = Publisher(RawTables(spark, data_dir), Warehouse(spark, output_dir))
    return publisher.extract_reconciliation(start)


def reporting_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = DEFAULT_START,
) -> DataFrame:
    """Publish both facts, the reconciliation report and the three extracts, and return row counts.

    Input schemas are validated before anything is written. An interrupted run resumes with its
    unfinished datasets.
    """
    return run_reporting(
        RawTables(spark, data_dir), Warehouse(spark, output_dir), start
    )


def _publisher(spark: SparkSession, data_dir: str, output_dir: str | None) -> Publisher:
    return Publisher(
        RawTables(spark, data_dir), Warehouse(spark, output_dir), rebuild=True
    )


def _sort_newest_first(fact: DataFrame) -> DataFrame:
    # Rows with equal sort keys go to one task, so add the partition ID to spread out skewed orders.
    return fact.orderBy(desc("localTime"), "refId", spark_partition_id())
