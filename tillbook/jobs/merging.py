"""Merge a raw table's update log into a stored copy of the table.

Each stored row records the update that wrote it, and deleted keys are retained as tombstones.
Stale updates that arrive late are therefore ignored, so merging is idempotent and independent of
batching and arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook.operators.updates import (
    UPDATE_ORDER,
    filter_newer_changes,
    get_latest_updates,
)
from tillbook.sources.schemas import UPDATE_HEADER, conform_to_schema
from tillbook.sources.tables import Table
from tillbook.support.scratch import materialize, scratch_scope


def load_and_upsert(
    table: Table, initial_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Create the table from ``initial_df`` if missing, merge updates and return current rows."""
    if not table.exists():
        active_df = initial_df.withColumn("is_deleted", lit(False))
        table.publish(
            conform_to_schema(active_df, {**dict(initial_df.dtypes), **UPDATE_HEADER})
        )
    merge_updates(table, updates_df)
    return get_current_rows(table)


def merge_updates(table: Table, updates_df: DataFrame) -> None:
    """Upsert the latest update per key, if newer than the stored row, in a single commit."""
    (key,) = table.layout.key
    target_df = table.read()
    with scratch_scope():
        latest_df = materialize(get_latest_updates(updates_df, key), "winning-updates")
        table.upsert(
            filter_newer_changes(target_df, latest_df, key, UPDATE_ORDER).select(
                *target_df.columns
            )
        )


def get_current_rows(table: Table) -> DataFrame:
    """Return the non-deleted rows, each with the ``update_id`` that wrote it, if any."""
    return table.read().filter(~col("is_deleted")).drop("updated_at", "is_deleted")
