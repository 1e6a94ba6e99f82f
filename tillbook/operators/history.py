"""Collapse the order update log into periods of unchanged status (SCD Type 2).

A window partitioned only by order would sort a heavily updated order in one task. The log is
instead range-partitioned into evenly sized slices. Runs are found within each partition and then
merged across partition boundaries, which needs only one summary row per order and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from tillbook.operators.updates import UPDATE_ORDER
from tillbook.support.joins import attach
from tillbook.support.scratch import materialize

STATE_COLUMNS = ("status", "payment_status", "is_deleted")


def build_status_history(updates: DataFrame) -> DataFrame:
    """Return one row per run of an order's consecutive same-state updates, versioned from 1."""
    runs = _find_runs_within_slices(updates)
    periods = (
        attach(runs, _compute_version_offsets(runs), "order_id", "slice")
        .groupBy(
            "order_id",
            (col("offset") + col("run")).cast("int").alias("version"),
            *STATE_COLUMNS,
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("update_count").alias("update_count"),
        )
    )
    next_periods = periods.select(
        "order_id",
        (col("version") - 1).alias("version"),
        col("valid_from").alias("valid_to"),
    )
    return periods.join(next_periods, ["order_id", "version"], "left").select(
        "order_id", "version", *STATE_COLUMNS, "valid_from", "valid_to", "update_count"
    )


def _find_runs_within_slices(updates: DataFrame) -> DataFrame:
    partitioned = (
        updates.select("order_id", *UPDATE_ORDER, *STATE_COLUMNS)
        .distinct()
        .repartitionByRange("order_id", *UPDATE_ORDER)
        .withColumn("slice", spark_partition_id())
    )
    window = Window.partitionBy("order_id", "slice").orderBy(*UPDATE_ORDER)
    state = struct(*STATE_COLUMNS)
    runs = (
        partitioned.withColumn("starts_run", ~state.eqNullSafe(lag(state).over(window)))
        .withColumn("run", count_if("starts_run").over(window))
        .groupBy("order_id", "slice", "run", *STATE_COLUMNS)
        .agg(F.min("updated_at").alias("valid_from"), count("*").alias("update_count"))
    )
    # Range boundaries are sampled. Materialize so all downstream steps see the same partitioning.
    return materialize(runs, "status-runs")


def _compute_version_offsets(runs: DataFrame) -> DataFrame:
    """Compute the offset that converts a run number to its version, per order and partition."""
    state = struct(*STATE_COLUMNS)
    partition_summaries = runs.groupBy("order_id", "slice").agg(
        count("*").alias("runs"),
        min_by(state, "run").alias("opening"),
        max_by(state, "run").alias("closing"),
    )
    window = Window.partitionBy("order_id").orderBy("slice")
    continues_run = col("opening").eqNullSafe(lag("closing").over(window))
    run_counts = partition_summaries.withColumn(
        "new_runs", col("runs") - continues_run.cast("int")
    )
    offset = F.sum("new_runs").over(window) - col("runs")
    return run_counts.select("order_id", "slice", offset.alias("offset"))
