"""Streaming aggregates (sums, minima and maxima) over deduplicated rows.

Spark's state store tracks which rows have been seen, partitioned by row identity. The metrics use
map-side partial aggregation, so a high-volume order or outlet doesn't cause skew.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    explode,
    lit,
    max_by,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from tillbook.functions import order_rules, periods
from tillbook.functions.money import sum_or_zero
from tillbook.operators.orders import explode_embedded_lines
from tillbook.operators.updates import UPDATE_ORDER
from tillbook.support.joins import union_by_name

_LATEST_UPDATE_COLUMNS = (
    "update_id",
    "updated_at",
    "is_deleted",
    "status",
    "payment_status",
    "total_amount",
)


@dataclass(frozen=True)
class IncrementalAggregate:
    """An incremental aggregation over a stream of ``rows``, counting duplicates once.

    ``contribution`` maps each input row to a partial aggregate, and ``combine`` merges partial
    aggregates with the same key.
    """

    rows: DataFrame
    contribution: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]


def aggregate_hourly_sales(orders: DataFrame) -> IncrementalAggregate:
    """Aggregate order counts and sales by outlet and clock hour. Exact duplicates count once."""
    dated_orders = orders.filter(col("order_date").isNotNull()).select(
        _row_digest().alias("digest"),
        "outlet_id",
        periods.hour_start(col("order_date")).alias("hour_start"),
        order_rules.is_cancelled().alias("cancelled"),
        "total_amount",
    )

    def to_partials(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*",
            "int(NOT cancelled) AS order_count",
            "int(cancelled) AS cancelled_count",
            "if(cancelled, 0, total_amount) AS nett_sales",
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        measures = ("order_count", "cancelled_count", "nett_sales")
        sums = (sum_or_zero(name).alias(name) for name in measures)
        return partials.groupBy("outlet_id", "hour_start").agg(*sums)

    return IncrementalAggregate(dated_orders, to_partials, merge_partials)


def aggregate_order_state(updates: DataFrame) -> IncrementalAggregate:
    """Track each order's latest update, update count and first cancellation time."""

    def to_partials(df: DataFrame) -> DataFrame:
        cancelled_at = when(order_rules.is_cancelled_or_refunded(), col("updated_at"))
        return df.withColumns(
            {"update_count": lit(1), "first_cancelled_at": cancelled_at}
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        return (
            partials.groupBy("order_id")
            .agg(
                max_by(struct(*_LATEST_UPDATE_COLUMNS), struct(*UPDATE_ORDER)).alias(
                    "latest"
                ),
                F.sum("update_count").alias("update_count"),
                F.min("first_cancelled_at").alias("first_cancelled_at"),
            )
            .select("order_id", "latest.*", "update_count", "first_cancelled_at")
        )

    return IncrementalAggregate(
        updates.select("order_id", *_LATEST_UPDATE_COLUMNS), to_partials, merge_partials
    )


def aggregate_order_completeness(
    orders: DataFrame, lines: DataFrame
) -> IncrementalAggregate:
    """Track whether each order and all the lines it lists have arrived.

    Each line ID is counted at most once per tag: ``listed``, ``arrived`` and ``known`` (seen in
    either stream). The missing count is then ``known`` minus ``arrived``, which requires neither
    a stream-stream join nor a set of IDs per order.
    """

    def tag_line_ids(df: DataFrame, tag: str) -> DataFrame:
        seen_as = explode(array(lit(tag), lit("known"))).alias("seen_as")
        lines_with_id = df.filter(col("order_detail_id").isNotNull())
        return lines_with_id.select("order_id", "order_detail_id", seen_as)

    def to_partials(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "order_id",
            "if(seen_as = 'order', 'waiting_for_lines', 'waiting_for_order') AS state",
            "int(seen_as = 'listed') AS listed_count",
            "int(seen_as = 'arrived') AS line_count",
            "int(seen_as = 'known') - int(seen_as = 'arrived') AS missing_count",
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        state = (
            when(bool_and(col("state") == "waiting_for_order"), "waiting_for_order")
            .when(
                (F.sum("line_count") == 0) | (F.sum("missing_count") > 0),
                "waiting_for_lines",
            )
            .otherwise("complete")
        )
        sums = (
            F.sum(name).alias(name)
            for name in ("listed_count", "line_count", "missing_count")
        )
        return partials.groupBy("order_id").agg(state.alias("state"), *sums)

    events = union_by_name(
        tag_line_ids(explode_embedded_lines(orders, "order_detail_id"), "listed"),
        tag_line_ids(lines, "arrived"),
        orders.select("order_id", lit("order").alias("seen_as")),
    )
    return IncrementalAggregate(events, to_partials, merge_partials)


def _row_digest() -> Column:
    """Hash all columns with SHA-256, so the state store holds 32 bytes instead of the full row."""
    row_json = to_json(
        struct("*"), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )
    return unhex(sha2(row_json, 256))
