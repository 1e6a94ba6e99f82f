"""Incrementally update the fact and anomaly tables as rows arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tillbook.operators import feed
from tillbook.operators.order_fact import build_row_level_fact
from tillbook.operators.rebuild import RebuildScope, Rebuild, select_line_keys
from tillbook.operators.updates import filter_newer_changes
from tillbook.sources import schemas
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.sinks import for_each_batch
from tillbook.support.joins import distinct_semi_join, bloom_semi_join, union_by_name
from tillbook.support.parallel import run_in_parallel
from tillbook.support.scratch import materialize
from tillbook.support.skew import find_hot_keys


def maintain_order_fact(till_feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain ``live_order_fact`` from each order's latest valid message, including its ID.

    Invalid messages are written to ``live_rejected_messages``.
    """
    fact_table = warehouse.table("live_order_fact")
    rejected_table = warehouse.table("live_rejected_messages")

    def upsert_orders(messages: DataFrame) -> None:
        latest = feed.get_latest_valid_messages(messages)
        if fact_table.exists():
            existing = fact_table.read().withColumnRenamed("refId", "order_id")
            latest = filter_newer_changes(existing, latest, "order_id", ["message_id"])
        fact_table.upsert(build_row_level_fact(latest, "message_id"))

    def process_batch(batch: DataFrame, _: int) -> None:
        messages = materialize(feed.parse_messages(batch).drop("lines"), "messages")
        run_in_parallel(
            warehouse.spark,
            lambda: upsert_orders(messages),
            lambda: rejected_table.upsert(feed.get_rejected_messages(messages)),
        )

    return for_each_batch(till_feed, warehouse, "live_order_fact", process_batch)


def maintain_item_fact(
    orders: DataFrame, lines: DataFrame, product_master: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain ``live_item_fact`` as the item fact of all rows received so far."""

    def build_items(rebuild: Rebuild) -> DataFrame:
        return rebuild.item_fact(product_master)

    return _rebuild_affected_orders(
        orders, lines, warehouse, "live_item_fact", build_items
    )


def maintain_anomalies(
    orders: DataFrame, lines: DataFrame, product_master: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain the report's anomalies in ``live_anomalies``; late rows can retract an anomaly."""

    def build_anomalies(rebuild: Rebuild) -> DataFrame:
        return rebuild.report(product_master).filter("Is_Anomaly")

    return _rebuild_affected_orders(
        orders, lines, warehouse, "live_anomalies", build_anomalies
    )


def _rebuild_affected_orders(
    orders: DataFrame,
    lines: DataFrame,
    warehouse: Warehouse,
    name: str,
    build: Callable[[Rebuild], DataFrame],
) -> DataStreamWriter:
    """Stage every incoming row and rebuild the orders affected by each micro-batch.

    One late line changes all items of its order and possibly of other orders, which no streaming
    operator can retract. Rows are therefore stored in a staging table instead of the state store.
    A narrow key index records which batches contain each order and how bundles are linked, so
    only those batches are read again.
    """
    table = warehouse.table(name)
    staging_table = warehouse.table(f"{name}_inputs")
    key_index = warehouse.table(f"{name}_keys")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Duplicate rows are meaningful here, so a replayed batch must not be staged twice.
        label = f"batch {batch_id}"
        if staging_table.latest().label != label:
            staging_table.append(
                batch.withColumn("batch_id", lit(batch_id).cast("bigint")), label
            )
        staged = staging_table.read()
        new_rows = staged.filter(col("batch_id") == batch_id)
        if key_index.latest().label != label:
            key_index.append(select_line_keys(new_rows, "batch_id"), label)
        rebuild = (
            _plan_incremental_rebuild(batch_id, key_index.read(), staged)
            if batch_id
            else _plan_initial_rebuild(new_rows)
        )
        table.replace_keys(rebuild.reach.affected, build(rebuild), label)

    input_stream = union_by_name(
        orders.withColumn("is_line", lit(False)), lines.withColumn("is_line", lit(True))
    )
    return for_each_batch(input_stream, warehouse, name, process_batch)


def _select_lines(staged: DataFrame) -> DataFrame:
    return staged.filter("is_line").select(*schemas.LINES)


def _select_orders(staged: DataFrame) -> DataFrame:
    return staged.filter("NOT is_line").select(*schemas.ORDERS)


def _plan_initial_rebuild(first_batch: DataFrame) -> Rebuild:
    order_ids = first_batch.select("order_id").distinct()
    return Rebuild(
        RebuildScope(order_ids, order_ids.limit(0)),
        _select_lines(first_batch),
        _select_orders(first_batch),
    )


def _plan_incremental_rebuild(
    batch_id: int, keys: DataFrame, staged: DataFrame
) -> Rebuild:
    """Plan a rebuild from a batch's rows, read in place, and related rows from earlier batches."""
    is_new = col("batch_id") == batch_id
    new_rows = staged.filter(is_new & col("order_id").isNotNull())
    scope = RebuildScope.of(new_rows, keys)
    prior_keys = distinct_semi_join(
        keys.filter(~is_new).select("order_id", "batch_id"), scope.needed
    )
    prior_keys = materialize(prior_keys, "known-orders")
    prior_batch_ids = [
        row.batch_id for row in prior_keys.select("batch_id").distinct().collect()
    ]
    # Neither items nor anomalies depend on an order's embedded line list, its largest column.
    candidates = staged.filter(col("batch_id").isin(prior_batch_ids)).drop(
        "order_details"
    )
    order_ids = prior_keys.select("order_id").distinct()
    prior_rows = materialize(
        bloom_semi_join(
            candidates, order_ids, hot=find_hot_keys(candidates, "order_id")
        ),
        "earlier-rows",
    )
    input_rows = union_by_name(new_rows, prior_rows)
    return Rebuild(scope, _select_lines(input_rows), _select_orders(input_rows))
