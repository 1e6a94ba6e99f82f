"""Incrementally recompute items for only the orders affected by a change.

Most items depend only on their own order's rows. A bundle also depends on its components and its
duplicate rows, either of which may belong to other orders. These dependencies are not transitive,
because a component contributes its prorated line rather than a computed item. The *affected*
orders are therefore the changed orders plus those containing a bundle they contribute to. The
rows *needed* for a rebuild are those of the affected orders and of their bundles' contributors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from tillbook.functions import line_rules
from tillbook.operators.item_fact import item_fact, item_sales
from tillbook.operators.order_fact import build_row_level_fact
from tillbook.operators.reconciliation import reconcile
from tillbook.support.joins import (
    distinct_semi_join,
    anti_join,
    semi_join,
    union_by_name,
)
from tillbook.support.parallel import run_in_parallel
from tillbook.support.scratch import materialize
from tillbook.support.skew import key_hash


def select_line_keys(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the keys ``RebuildScope`` needs: order id, parent id and, for bundles, line id."""
    bundle_id = when(line_rules.is_bundle(), col("order_detail_id")).alias("bundle_id")
    return lines.select("order_id", bundle_id, "parent_order_detail_id", *columns)


@dataclass(frozen=True)
class RebuildScope:
    """Ids of the orders ``affected`` by a change and of other orders ``contributing`` to them."""

    affected: DataFrame
    contributing: DataFrame

    @property
    def needed(self) -> DataFrame:
        """Ids of all orders required as input to rebuild the affected orders."""
        return union_by_name(self.affected, self.contributing)

    @classmethod
    def of(cls, changed: DataFrame, line_keys: DataFrame) -> RebuildScope:
        """Resolve the scope by following bundle links from the orders in ``changed``.

        ``line_keys`` is the ``select_line_keys`` output for both current and previous line
        versions, since removed links also matter. Each id set is materialized before use so Spark
        can tell whether to broadcast it and scan the keys without a shuffle.
        """
        bundles = _build_bundle_links(line_keys, "bundle_id")
        contributors = _build_bundle_links(
            line_keys, "bundle_id", "parent_order_detail_id"
        )
        changed = materialize(changed.select("order_id").distinct(), "changed-orders")
        affected = union_by_name(
            changed,
            _find_linked_orders(changed, leaving_by=contributors, arriving_by=bundles),
        )
        return cls(
            affected,
            _find_linked_orders(affected, leaving_by=bundles, arriving_by=contributors),
        )


@dataclass(frozen=True)
class Rebuild:
    """The input lines and order rows required to rebuild a ``RebuildScope``."""

    reach: RebuildScope
    lines: DataFrame
    orders: DataFrame

    @classmethod
    def stored(
        cls,
        scope: RebuildScope,
        load_lines: Callable[[], DataFrame],
        load_orders: Callable[[], DataFrame],
    ) -> Rebuild:
        """Load and materialize lines and orders in parallel for reuse by the item pipeline."""
        inputs = run_in_parallel(
            scope.needed.sparkSession,
            lambda: materialize(load_lines(), "needed-lines"),
            lambda: materialize(load_orders(), "needed-orders"),
        )
        return cls(scope, *inputs)

    def item_fact(self, product_master: DataFrame) -> DataFrame:
        """Build the item fact rows for the affected orders."""
        return self._only_affected(item_fact(self.lines, self.orders, product_master))

    def report(self, product_master: DataFrame) -> DataFrame:
        """Build the reconciliation report rows for the affected orders."""
        items = item_sales(self.lines, self.orders, product_master)
        return reconcile(
            self._only_affected(items),
            self._only_affected(build_row_level_fact(self.orders)),
        )

    def _only_affected(self, fact: DataFrame) -> DataFrame:
        # Use an anti join: few bundles span orders, so far fewer orders are excluded than kept.
        return anti_join(
            fact.filter("refId IS NOT NULL"), self.reach.contributing.toDF("refId")
        )


def _build_bundle_links(lines: DataFrame, *bundle_id_cols: str) -> DataFrame:
    bundle_refs = lines.select(
        "order_id", explode(array(*bundle_id_cols)).alias("bundle_id")
    ).dropna()
    return bundle_refs.select("order_id", key_hash("bundle_id").alias("link"))


def _find_linked_orders(
    order_ids: DataFrame, leaving_by: DataFrame, arriving_by: DataFrame
) -> DataFrame:
    """Find other linked orders. Join keys are hashed; a collision only rebuilds extra orders."""
    order_hash = key_hash("order_id").alias("order_hash")
    outgoing_links = semi_join(
        leaving_by.select(order_hash, "link").distinct(), order_ids.select(order_hash)
    )
    links = materialize(outgoing_links.select("link").distinct(), "bundle-links")
    linked_orders = distinct_semi_join(arriving_by, links).select("order_id").distinct()
    return materialize(anti_join(linked_orders, order_ids), "linked-orders")
