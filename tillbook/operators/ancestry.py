"""Resolve each order line's root ancestor using pointer doubling.

Every unresolved line points to an ancestor. Each iteration replaces that pointer with the
ancestor's own, doubling the distance covered, so a chain of n lines takes about log2(n) iterations.
If an unresolved chain terminates, the line nearest its end is resolved in the next iteration.
Once an iteration resolves nothing, all remaining lines must therefore be in or lead to a cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tillbook.support.joins import attach, look_up, union_by_name
from tillbook.support.scratch import materialize

ROOTED = "rooted"
BROKEN = "broken"
LOOP = "loop"

_STEP_COLUMNS = ("order_detail_id", "ancestor", "depth", "state")
_NEXT_STEP_COLUMNS = ("ancestor", "next_ancestor", "next_depth", "next_state")


def resolve_roots(lines_df: DataFrame) -> DataFrame:
    """Return each line id's ``state`` and, if it is rooted, its ``root_id`` and ``depth``."""
    is_unresolved = col("state").isNull()
    pointers_df = materialize(_init_ancestor_pointers(lines_df), "line-walks")
    resolved_df = pointers_df.filter(~is_unresolved)
    unresolved_df = pointers_df.filter(is_unresolved)
    unresolved_count = unresolved_df.count()
    previous_count = None
    while unresolved_count and unresolved_count != previous_count:
        # After the first iteration, only the few nested lines remain unresolved.
        join_fn = attach if previous_count is None else look_up
        ancestors_df = union_by_name(resolved_df, unresolved_df).toDF(
            *_NEXT_STEP_COLUMNS
        )
        pointers_df = materialize(
            _jump_pointers(join_fn(unresolved_df, ancestors_df, "ancestor")),
            "line-walks",
        )
        resolved_df = union_by_name(resolved_df, pointers_df.filter(~is_unresolved))
        unresolved_df = pointers_df.filter(is_unresolved)
        unresolved_count, previous_count = unresolved_df.count(), unresolved_count

    is_rooted = col("state") == ROOTED
    return union_by_name(resolved_df, unresolved_df.fillna({"state": LOOP})).select(
        "order_detail_id",
        "state",
        when(is_rooted, col("ancestor")).alias("root_id"),
        when(is_rooted, col("depth").cast("int")).alias("depth"),
    )


def _init_ancestor_pointers(lines_df: DataFrame) -> DataFrame:
    parents_df = lines_df.groupBy("order_detail_id").agg(
        F.min("parent_order_detail_id").alias("parent")
    )
    is_root = col("parent").isNull()
    return parents_df.select(
        "order_detail_id",
        coalesce("parent", "order_detail_id"),
        (~is_root).cast("bigint"),
        when(is_root, ROOTED),
    ).toDF(*_STEP_COLUMNS)


def _jump_pointers(joined_df: DataFrame) -> DataFrame:
    return joined_df.select(
        "order_detail_id",
        "next_ancestor",
        col("depth") + col("next_depth"),
        when(col("next_depth").isNull(), BROKEN).otherwise(col("next_state")),
    ).toDF(*_STEP_COLUMNS)
