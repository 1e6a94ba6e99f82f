"""Forecast each outlet's daily orders.

Daily counts for a single outlet are too noisy to model, so weekly seasonality and trend are fitted
at the chain level. The chain forecast is then allocated to outlets by their recent share of orders.
"""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    date_add,
    date_diff,
    explode,
    greatest,
    lit,
    pmod,
    regr_sxx,
    regr_sxy,
    sequence,
    try_divide,
    when,
)

from tillbook.functions import order_rules, periods
from tillbook.support.scratch import materialize

# Half-life of the exponential decay applied to daily orders when computing an outlet's share.
SHARE_HALF_LIFE_DAYS = 60

# Growth estimates from a short history are noisy, so they are shrunk towards zero. With this many
# training days, the estimate is halved.
GROWTH_SHRINKAGE_DAYS = 21


def forecast_demand(orders_df: DataFrame, cutoff: date) -> DataFrame:
    """Forecast from ``cutoff`` to the end of its month for each outlet with earlier sales."""
    forecast_start = periods.day_start(cutoff).cast("date")
    # Days are offsets from the cutoff, so training days are negative.
    demand_df = materialize(
        orders_df.filter(order_rules.is_dated_sale() & col("outlet_id").isNotNull())
        .groupBy(
            "outlet_id", date_diff(periods.order_day(), forecast_start).alias("day")
        )
        .agg(count_distinct("order_id").alias("actual")),
        "daily-demand",
    )
    train_df = demand_df.filter(col("day") < 0)
    weighted_orders = F.sum(col("actual") * F.pow(2, col("day") / SHARE_HALF_LIFE_DAYS))
    min_day_offset, chain_weighted_orders = train_df.agg(
        F.min("day"), weighted_orders
    ).first()
    training_days = -(min_day_offset or -1)

    outlets_df = train_df.groupBy("outlet_id").agg(
        (F.sum("actual") / training_days).alias("baseline"),
        try_divide(weighted_orders, lit(chain_weighted_orders)).alias("share"),
    )
    month_end_offset = calendar.monthrange(cutoff.year, cutoff.month)[1] - cutoff.day
    forecast = col("share") * _forecast_chain_orders(train_df, training_days)
    return (
        outlets_df.withColumn("day", explode(sequence(lit(0), lit(month_end_offset))))
        .join(demand_df, ["outlet_id", "day"], "left")
        .select(
            "outlet_id",
            date_add(forecast_start, "day").alias("localDate"),
            coalesce("actual", lit(0)).alias("actual"),
            "baseline",
            greatest(forecast, lit(0.0)).alias("forecast"),
        )
    )


def _forecast_chain_orders(train_df: DataFrame, training_days: int) -> Column:
    """Forecast chain-wide orders on ``day`` from per-weekday levels and a shared growth rate."""
    date_spine_df = train_df.sparkSession.range(
        -training_days, 0, numPartitions=1
    ).toDF("day")
    weekday = pmod("day", lit(7))
    weekday_stats = (
        train_df.unionByName(
            date_spine_df.withColumn("actual", lit(0)), allowMissingColumns=True
        )
        .groupBy("day")
        .agg(F.sum("actual").alias("orders"))
        .groupBy(weekday.alias("weekday"))
        .agg(
            avg("orders").alias("level"),
            avg("day").alias("centre"),
            regr_sxy("orders", "day").alias("covariation"),
            regr_sxx("orders", "day").alias("spread"),
        )
        .take(7)
    )
    weighted_sxx = sum(row.level * row.spread for row in weekday_stats)
    # The precision of a slope estimate grows with the cube of the number of training days.
    shrinkage_factor = training_days**3 / (training_days**3 + GROWTH_SHRINKAGE_DAYS**3)
    growth_rate = (
        shrinkage_factor
        * sum(row.covariation for row in weekday_stats)
        / (weighted_sxx or 1)
    )
    weekday_forecasts = (
        when(
            weekday == row.weekday,
            row.level * (1 + growth_rate * (col("day") - row.centre)),
        )
        for row in weekday_stats
    )
    return coalesce(
        *weekday_forecasts,
        lit(sum(row.level for row in weekday_stats) / len(weekday_stats)),
    )
