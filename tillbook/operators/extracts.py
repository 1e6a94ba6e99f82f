"""Date-filtered extracts for analysts. Orders without a date are always excluded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.functions.periods import day_start
from tillbook.support.joins import attach, bloom_filter
from tillbook.support.parallel import run_in_parallel
from tillbook.support.skew import find_hot_keys


def extract_orders_since(orders: DataFrame, start_date: date) -> DataFrame:
    """Return raw orders dated on or after ``start_date``, without the large embedded line list."""
    return orders.filter(col("order_date") >= day_start(start_date)).drop(
        "order_details"
    )


def extract_lines_since(
    lines: DataFrame, orders: DataFrame, start_date: date
) -> DataFrame:
    """Return raw lines, once per matching order row dated on or after ``start_date``."""
    recent_order_ids = extract_orders_since(orders, start_date).select("order_id")
    hot_lines, hot_orders = run_in_parallel(
        lines.sparkSession,
        lambda: find_hot_keys(lines, "order_id"),
        lambda: find_hot_keys(recent_order_ids, "order_id"),
    )
    candidate_lines = bloom_filter(lines, recent_order_ids)
    return attach(
        candidate_lines,
        recent_order_ids,
        "order_id",
        how="inner",
        hot=hot_lines,
        hot_in_other=hot_orders,
    )


def extract_report_since(report: DataFrame, start_date: date) -> DataFrame:
    """Return matched and unmatched report rows dated on or after ``start_date``."""
    return report.filter(col("LocalDate") >= day_start(start_date).cast("date"))
