"""Incrementally refresh the fact tables and the reconciliation report from the update logs.

The raw tables and the full update logs are the source of truth. A refresh rebuilds only the orders
affected by pending updates, replaces their rows in a single commit, and only then marks the
updates as applied. If it fails between those steps, the next run safely rebuilds the same orders.
A table that doesn't exist yet, or was built from different raw tables, is first published in full
from the raw tables.

The narrow index table ``raw_keys`` stores the source file of each order and line, and the links
between lines. A refresh resolves dependencies through this index and reads only the matching files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook.jobs.reporting import Publisher
from tillbook.operators.item_fact import item_sales
from tillbook.operators.order_fact import build_row_level_fact
from tillbook.operators.rebuild import RebuildScope, Rebuild, select_line_keys
from tillbook.operators.reconciliation import reconcile, find_state_changes
from tillbook.operators.updates import (
    get_current_lines,
    get_current_orders,
    get_upsert_rows,
)
from tillbook.sources.raw import LINE_UPDATES, LINES, ORDER_UPDATES, ORDERS, RawTables
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse
from tillbook.support.joins import (
    distinct_semi_join,
    anti_join,
    bloom_semi_join,
    semi_join,
    union_by_name,
)
from tillbook.support.parallel import run_in_parallel
from tillbook.support.scratch import materialize, scratch_scope
from tillbook.support.skew import find_hot_keys

_FILE_PATH_COLUMN = "_metadata.file_path"


def refresh_order_fact(raw: RawTables, warehouse: Warehouse) -> DataFrame:
    """Upsert or delete the rows of updated orders, and return the refreshed fact table."""
    table = warehouse.table("order_fact")
    Publisher(raw, warehouse).order_fact()
    with _pending_updates(table, raw, ORDER_UPDATES) as pending_df:
        if not pending_df.isEmpty():
            changed_ids_df = pending_df.select("order_id").distinct()
            orders_df = get_upsert_rows(
                semi_join(raw.order_updates, changed_ids_df), "order_id"
            )
            table.replace_keys(changed_ids_df, build_row_level_fact(orders_df))
    return table.read()


def refresh_item_fact(raw: RawTables, warehouse: Warehouse) -> DataFrame:
    """Replace all item rows of the affected orders, and return the refreshed fact table."""
    table = warehouse.table("item_fact")
    publisher = Publisher(raw, warehouse)
    _, keys_df = run_in_parallel(
        raw.spark, publisher.item_fact, lambda: _publish_raw_keys(publisher)
    )
    with _pending_updates(table, raw, ORDER_UPDATES, LINE_UPDATES) as pending_df:
        if not pending_df.isEmpty():
            rebuild = _apply_corrections(
                _load_original_rows(pending_df, keys_df, raw), raw
            )
            table.replace_keys(
                rebuild.reach.affected, rebuild.item_fact(raw.product_master)
            )
    return table.read()


def refresh_reconciliation(raw: RawTables, warehouse: Warehouse) -> DataFrame:
    """Reconcile the affected orders and return those whose state differs from the raw baseline.

    Each refresh compares against the original raw rows rather than the previous refresh, so the
    result is independent of how the updates were batched.
    """
    table = warehouse.table("reconciliation_report")
    changes_table = warehouse.table("reconciliation_changes")
    publisher = Publisher(raw, warehouse)
    product_master_df = raw.product_master

    def build_full_report() -> DataFrame:
        return reconcile(
            item_sales(raw.lines, raw.orders, product_master_df),
            build_row_level_fact(raw.orders),
        )

    _, keys_df = run_in_parallel(
        raw.spark,
        lambda: publisher.publish("reconciliation_report", build_full_report),
        lambda: _publish_raw_keys(publisher),
    )
    source = f"report edition {table.latest().edition}"
    is_first_refresh = changes_table.latest().source != source
    with _pending_updates(table, raw, ORDER_UPDATES, LINE_UPDATES) as pending_df:
        if is_first_refresh or not pending_df.isEmpty():
            original = _load_original_rows(pending_df, keys_df, raw)
            before_df, after_df = run_in_parallel(
                raw.spark,
                lambda: original.report(product_master_df),
                lambda: materialize(
                    _apply_corrections(original, raw).report(product_master_df),
                    "report-rows",
                ),
            )
            table.replace_keys(original.reach.affected, after_df)
            if is_first_refresh:
                changes_table.publish(find_state_changes(before_df, after_df), source)
            else:
                changes_table.replace_keys(
                    original.reach.affected, find_state_changes(before_df, after_df)
                )
    return changes_table.read()


@contextmanager
def _pending_updates(table: Table, raw: RawTables, *logs: str) -> Iterator[DataFrame]:
    """Yield the keys of updates not yet applied to ``table``, and mark them applied on success.

    Republishing the table resets this tracking, since its rows revert to the raw data.
    """
    applied_table = Table(raw.spark, f"{table.path}/applied/{table.latest().edition}")
    updates_df = union_by_name(
        *(raw.read(log).withColumn("log", lit(log)) for log in logs)
    )
    id_cols = [
        name for name in ("order_id", "order_detail_id") if name in updates_df.columns
    ]
    updates_df = updates_df.select("log", "update_id", *id_cols).distinct()
    with scratch_scope():
        unapplied_df = (
            anti_join(updates_df, applied_table.read())
            if applied_table.exists()
            else updates_df
        )
        pending_df = materialize(unapplied_df, "pending-updates")
        yield pending_df
        if not pending_df.isEmpty():
            applied_table.append(pending_df.select("log", "update_id"))


def _publish_raw_keys(publisher: Publisher) -> DataFrame:
    raw = publisher.raw
    file_path = col(_FILE_PATH_COLUMN).alias("file")
    keys_df = union_by_name(
        select_line_keys(raw.lines, "order_detail_id", file_path),
        raw.orders.select("order_id", file_path),
    )
    return publisher.publish("raw_keys", lambda: keys_df, inputs=(ORDERS, LINES))


def _load_original_rows(
    pending_df: DataFrame, keys_df: DataFrame, raw: RawTables
) -> Rebuild:
    """Determine the rebuild scope of the pending updates and load its original raw rows."""
    # An update can move a line between orders, so every order that ever contained it is affected.
    versions_df = union_by_name(
        keys_df, select_line_keys(raw.line_updates, "order_detail_id")
    )
    updated_line_ids_df = pending_df.select("order_detail_id").dropna().distinct()
    line_orders_df = distinct_semi_join(
        versions_df.select("order_id", "order_detail_id"), updated_line_ids_df
    )
    scope = RebuildScope.of(
        union_by_name(pending_df.select("order_id"), line_orders_df.select("order_id")),
        versions_df,
    )
    order_files_df = distinct_semi_join(
        keys_df.select("order_id", "file"), scope.needed
    )
    file_paths = [
        row.file for row in order_files_df.select("file").distinct().collect()
    ]

    def filter_to_scope(df: DataFrame) -> DataFrame:
        pruned_df = df.filter(col(_FILE_PATH_COLUMN).isin(file_paths))
        return bloom_semi_join(
            pruned_df, scope.needed, hot=find_hot_keys(pruned_df, "order_id")
        )

    return Rebuild.stored(
        scope, lambda: filter_to_scope(raw.lines), lambda: filter_to_scope(raw.orders)
    )


def _apply_corrections(original: Rebuild, raw: RawTables) -> Rebuild:
    order_ids_df = original.reach.needed
    return Rebuild.stored(
        original.reach,
        lambda: get_current_lines(original.lines, raw.line_updates, order_ids_df),
        lambda: get_current_orders(original.orders, raw.order_updates, order_ids_df),
    )
