"""Approximate aggregates using fixed-size sketches, which merge map-side for any group size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tillbook.functions import order_rules, periods

# 2^14 registers give a standard error of 0.8% in at most 16 KB per sketch.
HLL_PRECISION = 14

# Percentiles have a relative rank error of at most 1/10,000.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# This many counters keeps the error in an account's count below 0.04% of all rows.
MAX_TRACKED_ACCOUNTS = 10_000


def build_daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of customer ids per outlet and day."""
    return (
        orders.filter(
            "customer_id IS NOT NULL AND outlet_id IS NOT NULL AND order_date IS NOT NULL"
        ).groupBy("outlet_id", periods.order_day().alias("localDate"))
        # Hash the ids first, because the sketch would skip an empty string.
        .agg(hll_sketch_agg(xxhash64("customer_id"), HLL_PRECISION).alias("customers"))
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per outlet and month, per outlet, per month and overall."""
    all_outlets = grouping("outlet_id") == 1
    all_months = grouping("localMonth") == 1
    level = (
        when(all_outlets & all_months, "all")
        .when(all_outlets, "month")
        .when(all_months, "outlet")
        .otherwise("outlet_month")
    )
    estimate = hll_sketch_estimate(hll_union_agg("customers"))
    return (
        sketches.withColumn("localMonth", periods.month_label(col("localDate")))
        .cube("outlet_id", "localMonth")
        .agg(level.alias("level"), estimate.alias("customer_estimate"))
        .select("level", "outlet_id", "localMonth", "customer_estimate")
    )


def estimate_service_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate percentiles of the seconds from order to handover, per outlet and delivery method."""
    wait_percentiles = percentile_approx(
        periods.wait_seconds(), list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        orders.filter(order_rules.is_handed_over())
        .groupBy("outlet_id", order_rules.delivery_method().alias("deliveryMethod"))
        .agg(count("*").alias("row_count"), wait_percentiles.alias("waits"))
        .withColumns(
            {name: get("waits", index) for index, name in enumerate(PERCENTILES)}
        )
        .drop("waits")
    )


def find_heavy_hitter_accounts(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return accounts with at least ``min_share`` of all rows that have a customer id.

    The threshold is set 25% below ``min_share`` so that sketch error can't cause false negatives.
    """
    threshold = min_share * 0.75
    top_accounts = call_function(
        "approx_top_k",
        col("customer_id"),
        lit(math.ceil(2 / threshold)),
        lit(MAX_TRACKED_ACCOUNTS),
    )
    return (
        orders.filter(col("customer_id").isNotNull())
        .agg(top_accounts.alias("leaders"), count("*").alias("total_rows"))
        .select(inline("leaders").alias("customer_id", "row_estimate"), "total_rows")
        .filter(col("row_estimate") >= col("total_rows") * threshold)
    )
