"""Catalog of published tables, all stored under one output folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.exports import Export
from tillbook.sources.tables import TableLayout, Table
from tillbook.support.parallel import run_in_parallel
from tillbook.support.scratch import create_scratch_folder

# Orders are corrected by day and items are reported by month. The report is so narrow that daily
# partitions would only produce small files. The item fact is too wide and too large for an extra
# shuffle by date, so that is deferred to compaction.
_ORDER_FACT_LAYOUT = TableLayout(
    ("refId",), cluster_by="localDate", partition_by="localDate"
)
_ITEM_FACT_LAYOUT = TableLayout(
    ("refId",), partition_by="localMonth", sort_by="localDate"
)
_REPORT_LAYOUT = TableLayout(("RefId",), cluster_by="LocalDate")
_STAGING_LAYOUT = TableLayout(partition_by="batch_id")

EXTRACTS = ("extract_orders", "extract_order_details", "extract_reconciliation")

TABLES = {
    # Fact tables, their reconciliation, and the key index that refreshes use to find raw rows.
    "order_fact": _ORDER_FACT_LAYOUT,
    "item_fact": _ITEM_FACT_LAYOUT,
    "reconciliation_report": _REPORT_LAYOUT,
    "reconciliation_changes": TableLayout(("RefId",)),
    "raw_keys": TableLayout(),
    # Ingested from till messages.
    "feed_orders": TableLayout(),
    "feed_order_details": TableLayout(),
    "feed_rejected_messages": TableLayout(),
    "feed_rejected_lines": TableLayout(),
    # Raw rows, classified by the validation rules.
    "orders_findings": TableLayout(),
    "orders_clean": TableLayout(),
    "orders_quarantine": TableLayout(),
    "order_details_findings": TableLayout(),
    "order_details_clean": TableLayout(),
    "order_details_quarantine": TableLayout(),
    # Raw rows with their updates merged in.
    "orders": TableLayout(("order_id",)),
    "order_details": TableLayout(("order_detail_id",)),
    # Auxiliary report outputs.
    "order_status_history": TableLayout(),
    "line_promo_lists": TableLayout(),
    "daily_customer_sketches": TableLayout(),
    # Month-end accounting.
    "monthly_tax_report": TableLayout(),
    "tax_held_back_orders": TableLayout(),
    "restated_orders": TableLayout(),
    # Maintained by streaming jobs.
    "live_order_fact": _ORDER_FACT_LAYOUT,
    "live_rejected_messages": TableLayout(("message_id",)),
    "live_item_fact": _ITEM_FACT_LAYOUT,
    "live_item_fact_inputs": _STAGING_LAYOUT,
    "live_item_fact_keys": TableLayout(),
    "live_anomalies": TableLayout(("RefId",)),
    "live_anomalies_inputs": _STAGING_LAYOUT,
    "live_anomalies_keys": TableLayout(),
    "live_order_completeness": TableLayout(("order_id",)),
    "live_hourly_sales": TableLayout(("outlet_id", "hour_start")),
    "live_order_state": TableLayout(("order_id",)),
}


class Warehouse:
    """The published tables in ``folder``, by default a new one under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (folder or create_scratch_folder(spark, "warehouse")).rstrip("/")

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", TABLES[name])

    def dataset(self, name: str) -> Table | Export:
        return (
            Export(self.spark, self.folder, name)
            if name in EXTRACTS
            else self.table(name)
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written data."""
        table = self.table(name)
        table.publish(df)
        return table.read()

    def publish_all(self, **tables: DataFrame) -> None:
        """Overwrite several tables in parallel."""
        actions = (partial(self.table(name).publish, df) for name, df in tables.items())
        run_in_parallel(self.spark, *actions)

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the stream that writes to a table."""
        return f"{self.folder}/{name}/stream"

    def published(self) -> list[str]:
        return [name for name in (*TABLES, *EXTRACTS) if self.dataset(name).exists()]

    def register_views(self) -> None:
        """Register every published table as a temporary view with the same name."""
        for name in self.published():
            self.dataset(name).read().createOrReplaceTempView(name)
