"""Ingest till messages and validate raw rows. Runs are idempotent: each overwrites its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook.operators import feed, validation
from tillbook.sources import schemas
from tillbook.sources.warehouse import Warehouse
from tillbook.support.scratch import materialize


def load_feed_orders(feed_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish each order's latest valid message and the rejected messages; return all outcomes."""
    parsed_df = feed.parse_messages(feed_df)
    messages_df = materialize(parsed_df.drop("lines"), "messages")
    warehouse.publish_all(
        feed_orders=feed.get_latest_valid_messages(messages_df).select(*schemas.ORDERS),
        feed_rejected_messages=feed.get_rejected_messages(messages_df),
    )
    return feed.get_message_outcomes(messages_df)


def load_feed_lines(feed_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish and return the accepted lines from each order's latest valid message.

    Lines without an ID are published to ``feed_rejected_lines``.
    """
    parsed_df = feed.parse_messages(feed_df).select(
        "message_id", "order_id", "fault", "lines"
    )
    latest_df = feed.get_latest_valid_messages(materialize(parsed_df, "messages"))
    lines_df = materialize(feed.explode_message_lines(latest_df), "message-lines")
    accepted_df = lines_df.filter(col("rejected_entry").isNull()).drop("rejected_entry")
    rejected_df = lines_df.filter(col("rejected_entry").isNotNull()).select(
        "message_id",
        "line_number",
        "order_id",
        col("rejected_entry").alias("entry"),
        lit("no_line_id").alias("reason"),
    )
    warehouse.publish_all(
        feed_order_details=accepted_df.select(*schemas.LINES),
        feed_rejected_lines=rejected_df,
    )
    return accepted_df


def validate_orders(orders_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish ``orders_clean`` and ``orders_quarantine``, and return the findings."""
    return _publish_validation_results(
        warehouse, "orders", orders_df, validation.order_findings(orders_df), "order_id"
    )


def validate_lines(
    lines_df: DataFrame, orders_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Publish ``order_details_clean`` and ``order_details_quarantine``; return the findings."""
    findings_df = validation.line_findings(lines_df, orders_df)
    return _publish_validation_results(
        warehouse, "order_details", lines_df, findings_df, "order_detail_id"
    )


def _publish_validation_results(
    warehouse: Warehouse,
    table_prefix: str,
    df: DataFrame,
    findings_df: DataFrame,
    key: str,
) -> DataFrame:
    """Publish the findings, then use them to split ``df`` into clean and quarantine tables."""
    published_df = warehouse.publish(f"{table_prefix}_findings", findings_df)
    valid_df, invalid_df = validation.split_valid_invalid(df, published_df, key)
    warehouse.publish_all(
        **{f"{table_prefix}_clean": valid_df, f"{table_prefix}_quarantine": invalid_df}
    )
    return published_df
