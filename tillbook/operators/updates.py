"""Apply update logs.

An update holds a row's whole new state, or a deletion. Of a key's updates the one with the
greatest ``updated_at``, then ``update_id``, wins, so order of arrival and redelivery don't matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from tillbook.support.joins import anti_join, semi_join, look_up, union_by_name
from tillbook.support.scratch import materialize
from tillbook.support.skew import find_hot_keys

UPDATE_ORDER = ("updated_at", "update_id")


def get_latest_updates(updates: DataFrame, key: str) -> DataFrame:
    """Each key's latest update. Tasks pick their own winners first, so a hot key stays small."""
    winner = max_by(struct("*"), struct(*UPDATE_ORDER))
    return updates.groupBy(key).agg(winner.alias("winner")).select("winner.*")


def get_upsert_rows(updates: DataFrame, key: str) -> DataFrame:
    """The winning updates that aren't deletions."""
    return get_latest_updates(updates, key).filter(~col("is_deleted"))


def apply_updates(rows: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """``rows``, with all rows of each updated key replaced by its surviving row, if any."""
    untouched = anti_join(
        rows, updates.select(key).distinct(), hot=find_hot_keys(rows, key)
    )
    return union_by_name(untouched, get_upsert_rows(updates, key).select(*rows.columns))


def get_current_orders(
    orders: DataFrame, updates: DataFrame, order_ids: DataFrame
) -> DataFrame:
    """The current rows of some orders. Both inputs are cut down before they meet in a shuffle."""
    wanted = semi_join(orders, order_ids, hot=find_hot_keys(orders, "order_id"))
    return apply_updates(wanted, semi_join(updates, order_ids), "order_id")


def get_current_lines(
    lines: DataFrame, updates: DataFrame, order_ids: DataFrame
) -> DataFrame:
    """The current lines of some orders, given the ``lines`` that these were first loaded with.

    Winners are picked only for the line ids that have ever lain in one of the orders.
    """
    ever = (
        union_by_name(lines, semi_join(updates, order_ids))
        .select("order_detail_id")
        .distinct()
    )
    their_updates = materialize(semi_join(updates, ever), "line-updates")
    current = apply_updates(lines, their_updates, "order_detail_id")
    return semi_join(current, order_ids, hot=find_hot_keys(lines, "order_id"))


def filter_newer_changes(
    stored: DataFrame, changes: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """The changes that come later in ``order`` than the stored row of their key, if it has one."""
    version = struct(*order)
    # Rows of the first load have no version; their files are skipped by their statistics.
    versioned = stored.filter(col(order[-1]).isNotNull())
    versions = versioned.select(key, version.alias("stored_version"))
    is_newer = col("stored_version").isNull() | (version > col("stored_version"))
    return look_up(changes, versions, key).filter(is_newer).drop("stored_version")
