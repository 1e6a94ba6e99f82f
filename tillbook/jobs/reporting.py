"""Publish the order and item fact tables, the reconciliation report and the analyst extracts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from tillbook.operators import extracts
from tillbook.operators.item_fact import item_fact
from tillbook.operators.order_fact import order_fact
from tillbook.operators.reconciliation import reconcile
from tillbook.sources.raw import LINES, ORDERS, PRODUCT_MASTER, RawTables
from tillbook.sources.warehouse import Warehouse
from tillbook.support.joins import union_by_name
from tillbook.support.parallel import run_in_parallel
from tillbook.support.scratch import scratch_scope
from tillbook.support.session import get_till_system

INPUTS = (ORDERS, LINES, PRODUCT_MASTER)

# Maps each output dataset to its order ID column.
DATASETS = {
    "order_fact": "refId",
    "item_fact": "refId",
    "reconciliation_report": "RefId",
    "extract_orders": "order_id",
    "extract_order_details": "order_id",
    "extract_reconciliation": "RefId",
}


class Publisher:
    """Publishes a dataset after its upstream dependencies and returns the stored result.

    Unless ``rebuild`` is set, a dataset built from the same input files is reused, including any
    later incremental refreshes. Each dataset is also registered as a temp view under its name.
    """

    def __init__(
        self, raw: RawTables, warehouse: Warehouse, rebuild: bool = False
    ) -> None:
        self.raw = raw
        self.warehouse = warehouse
        self.rebuild = rebuild
        self._fingerprint = cache(raw.fingerprint)

    def order_fact(self) -> DataFrame:
        return self.publish(
            "order_fact",
            lambda: order_fact(self.raw.orders, scan_twice=True),
            inputs=[ORDERS],
        )

    def item_fact(self) -> DataFrame:
        raw = self.raw
        return self.publish(
            "item_fact", lambda: item_fact(raw.lines, raw.orders, raw.product_master)
        )

    def reconciliation_report(self) -> DataFrame:
        return self.publish(
            "reconciliation_report",
            lambda: reconcile(
                *run_in_parallel(self.raw.spark, self.item_fact, self.order_fact)
            ),
        )

    def extract_orders(self, start_date: date) -> DataFrame:
        return self._export(
            "extract_orders",
            lambda: extracts.extract_orders_since(self.raw.orders, start_date),
            lambda: f"{self._fingerprint(ORDERS)} from {start_date}",
        )

    def extract_order_details(self, start_date: date) -> DataFrame:
        return self._export(
            "extract_order_details",
            lambda: extracts.extract_lines_since(
                self.raw.lines, self.raw.orders, start_date
            ),
            lambda: f"{self._fingerprint(ORDERS, LINES)} from {start_date}",
        )

    def extract_reconciliation(self, start_date: date) -> DataFrame:
        report_df = self.reconciliation_report()
        version = self.warehouse.table("reconciliation_report").latest().version
        return self._export(
            "extract_reconciliation",
            lambda: extracts.extract_report_since(report_df, start_date),
            lambda: f"report version {version} from {start_date}",
        )

    def publish(
        self, name: str, build: Callable[[], DataFrame], inputs: Sequence[str] = INPUTS
    ) -> DataFrame:
        """Publish table ``name`` if needed and return it. ``inputs`` lists its raw sources."""
        table = self.warehouse.table(name)
        source = f"{get_till_system(self.raw.spark)} files {self._fingerprint(*inputs)}"
        if self.rebuild or table.latest().source != source:
            with scratch_scope():
                table.publish(build(), source)
        return _register_view(name, table.read())

    def _export(
        self, name: str, build: Callable[[], DataFrame], get_label: Callable[[], str]
    ) -> DataFrame:
        dataset = self.warehouse.dataset(name)
        label = "" if self.rebuild else get_label()
        is_current = not self.rebuild and dataset.label() == label
        return _register_view(
            name, dataset.read() if is_current else dataset.publish(build(), label)
        )


def run_reporting(raw: RawTables, warehouse: Warehouse, start_date: date) -> DataFrame:
    """Publish all six datasets, skipping those already up to date, and return summary counts."""
    raw.check_schemas(*INPUTS)
    publisher = Publisher(raw, warehouse)
    run_in_parallel(
        raw.spark,
        publisher.item_fact,
        publisher.order_fact,
        lambda: publisher.extract_orders(start_date),
        lambda: publisher.extract_order_details(start_date),
    )
    publisher.extract_reconciliation(start_date)
    return union_by_name(
        *(
            _summarize_dataset(warehouse, name, column)
            for name, column in DATASETS.items()
        )
    )


def _register_view(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def _summarize_dataset(warehouse: Warehouse, name: str, order_id_col: str) -> DataFrame:
    df = warehouse.dataset(name).read()
    return df.agg(
        lit(name).alias("dataset"),
        count("*").alias("row_count"),
        count_distinct(order_id_col).alias("order_count"),
        lit(len(df.columns)).alias("column_count"),
    )
