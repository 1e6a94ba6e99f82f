"""Inputs shared by multiple queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.jobs.reporting import Publisher
from tillbook.operators.item_fact import item_fact, item_sales
from tillbook.operators.order_fact import order_fact, build_row_level_fact
from tillbook.operators.reconciliation import ITEM_COLUMNS, reconcile
from tillbook.sources.raw import RawTables
from tillbook.sources.warehouse import Warehouse
from tillbook.support.joins import semi_join
from tillbook.support.scratch import materialize

# First day of the open period: the start date for extracts and backfills, and the training cutoff.
DEFAULT_START = date(2026, 3, 1)


class Facts:
    """Facts computed lazily from the raw tables, so Spark can prune unused columns."""

    def __init__(self, raw: RawTables) -> None:
        self.raw = raw

    def order_fact(self) -> DataFrame:
        return order_fact(self.raw.orders)

    def order_sales(self) -> DataFrame:
        """Return the order fact for reports that don't need its item counts."""
        return build_row_level_fact(self.raw.orders)

    def item_fact(self) -> DataFrame:
        return item_fact(self.raw.lines, self.raw.orders, self.raw.product_master)

    def item_sales(self, with_variants: bool = False) -> DataFrame:
        return item_sales(
            self.raw.lines, self.raw.orders, self.raw.product_master, with_variants
        )

    def reconciliation_report(self) -> DataFrame:
        return reconcile(self.item_sales(), self.order_sales())

    def report_and_items(
        self, order_filter: Column, *columns: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the report and given item columns for at least the orders matching the filter."""
        sales = self.order_sales()
        order_ids = materialize(
            sales.filter(order_filter).select("refId").distinct(), "wanted-orders"
        )
        projected_items = self.item_fact().select(
            *dict.fromkeys((*ITEM_COLUMNS, *columns))
        )
        items = materialize(semi_join(projected_items, order_ids), "items")
        return reconcile(items, semi_join(sales, order_ids)), items


class PublishedFacts(Facts):
    """Facts read from published tables, where unused columns are never scanned."""

    def __init__(self, raw: RawTables, warehouse: Warehouse) -> None:
        super().__init__(raw)
        self._publisher = Publisher(raw, warehouse)

    def order_fact(self) -> DataFrame:
        return self._publisher.order_fact()

    def order_sales(self) -> DataFrame:
        return self.order_fact()

    def item_fact(self) -> DataFrame:
        return self._publisher.item_fact()

    def item_sales(self, with_variants: bool = False) -> DataFrame:
        return self.item_fact()

    def reconciliation_report(self) -> DataFrame:
        return self._publisher.reconciliation_report()

    def report_and_items(
        self, order_filter: Column, *columns: str
    ) -> tuple[DataFrame, DataFrame]:
        return self.reconciliation_report(), self.item_fact()


def load_facts(spark: SparkSession, data_dir: str, output_dir: str | None) -> Facts:
    """Load the facts used as input to a report.

    If ``output_dir`` is set, use the tables published there as of the last run or refresh, so
    multiple reports share one computation. Any table that is missing or was built from different
    raw tables is published first.
    """
    raw = RawTables(spark, data_dir)
    return (
        PublishedFacts(raw, Warehouse(spark, output_dir)) if output_dir else Facts(raw)
    )
