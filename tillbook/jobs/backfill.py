"""Backfill the order fact from a start date, leaving earlier and undated rows unchanged."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, date_diff, expr, floor

from tillbook.functions import order_rules, periods
from tillbook.functions.money import sum_or_zero
from tillbook.jobs.reporting import Publisher
from tillbook.operators.extracts import extract_orders_since
from tillbook.operators.order_fact import order_fact
from tillbook.operators.updates import get_current_orders
from tillbook.sources.raw import ORDER_UPDATES, ORDERS, RawTables
from tillbook.sources.warehouse import Warehouse
from tillbook.support.joins import union_by_name
from tillbook.support.scratch import materialize, scratch_scope

_FINISHED_MARKER = "the end"


def backfill_order_fact(
    raw: RawTables, warehouse: Warehouse, start_date: date, days_per_commit: int = 16
) -> DataFrame:
    """Rebuild the order fact from ``start_date`` onward using corrected orders, and return it.

    Dates are committed in batches. Each commit label records the backfill's progress, so a
    restart with the same input files resumes from the first unfinished date.
    """
    table = warehouse.table("order_fact")
    Publisher(raw, warehouse).order_fact()
    label_prefix = (
        f"backfill of {raw.fingerprint(ORDERS, ORDER_UPDATES)} from {start_date} until "
    )
    label = table.latest().label or ""
    checkpoint = (
        label.removeprefix(label_prefix)
        if label.startswith(label_prefix)
        else start_date.isoformat()
    )
    if checkpoint != _FINISHED_MARKER:
        resume_date = date.fromisoformat(checkpoint)
        with scratch_scope():
            fact_df = materialize(_build_corrected_fact(raw, resume_date), "backfill")
            # Batches are contiguous and the last is open-ended, so now-empty dates are cleared too.
            boundaries = _get_batch_start_dates(fact_df, resume_date, days_per_commit)[
                1:
            ]
            for batch_start, batch_end in zip(
                [resume_date, *boundaries], [*boundaries, None], strict=True
            ):
                table.replace_where(
                    _date_range_predicate(batch_start, batch_end),
                    fact_df,
                    f"{label_prefix}{batch_end or _FINISHED_MARKER}",
                )
    return table.read()


def daily_totals(fact_df: DataFrame, start_date: date) -> DataFrame:
    """Aggregate the order fact by day, flagging days covered by a backfill from ``start_date``."""
    return fact_df.groupBy("localDate").agg(
        expr(f"({_date_range_predicate(start_date, None)}) IS TRUE").alias("rebuilt"),
        count("*").alias("row_count"),
        count_if(~order_rules.is_completed()).alias("cancelled_count"),
        sum_or_zero("total").alias("total"),
    )


def _build_corrected_fact(raw: RawTables, start_date: date) -> DataFrame:
    # Item counts are summed over all rows of an order, including those dated before the range.
    versions_df = union_by_name(raw.orders, raw.order_updates)
    in_range_ids_df = (
        extract_orders_since(versions_df, start_date).select("order_id").distinct()
    )
    order_ids_df = materialize(in_range_ids_df, "backfill-orders")
    fact_df = order_fact(
        get_current_orders(raw.orders, raw.order_updates, order_ids_df)
    )
    # Sort by date so each batch can skip data pages outside its range.
    return fact_df.filter(_date_range_predicate(start_date, None)).sortWithinPartitions(
        "localDate"
    )


def _get_batch_start_dates(
    df: DataFrame, start_date: date, days_per_batch: int
) -> list[date]:
    """Return the start date of each non-empty batch. Collects at most one row per date."""
    batch_index = floor(
        date_diff("localDate", periods.day_start(start_date)) / days_per_batch
    )
    batch_indices = sorted(
        row[0] for row in df.select(batch_index).distinct().collect()
    )
    return [
        start_date + timedelta(days=days_per_batch * index) for index in batch_indices
    ]


def _date_range_predicate(start_date: date, end_date: date | None) -> str:
    condition = f"localDate >= DATE '{start_date}'"
    return f"{condition} AND localDate < DATE '{end_date}'" if end_date else condition
