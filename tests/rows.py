"""Builders for small raw test tables. Columns omitted from a row default to null."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import schemas
from tillbook.sources.raw import SCHEMAS

NOON = datetime(2026, 3, 2, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def order(order_id: str, value: float | None = 100.0, **columns) -> dict:
    """Build a completed in-store order with no tax, charges, discounts or promotions."""
    return {
        "order_id": order_id,
        "outlet_id": "shop",
        "channel": "store",
        "channel_detail": "pos",
        "order_type": "Dine In",
        "order_date": NOON,
        "status": "completed",
        "payment_status": "paid",
        "currency": "IDR",
        "subtotal": value,
        "total_order_amount": value,
        "total_amount": value,
        "total_tax_amount": 0.0,
        "total_additional_final_amount": 0.0,
        "total_discount_amount": 0.0,
        "total_promotion_amount": 0.0,
        **columns,
    }


def make_product_line(
    line_id: str, order_id: str, value: float | None = 100.0, **columns
) -> dict:
    return {
        "order_detail_id": line_id,
        "order_id": order_id,
        "sku": "COF0001",
        "product_id": f"product-{line_id}",
        "product_name": "Latte",
        "quantity": 1.0,
        "total_order_amount": value,
        **columns,
    }


def make_bundle_line(
    line_id: str, order_id: str, value: float = 100.0, **columns
) -> dict:
    return make_product_line(
        line_id, order_id, value, **{"sku": "BND0001", "product_name": "Duo", **columns}
    )


def make_modifier_line(
    line_id: str, order_id: str, parent_id: str | None, value: float = 0, **columns
) -> dict:
    modifier_keys = {
        "parent_order_detail_id": parent_id,
        "product_modifier_id": "option",
    }
    return make_product_line(
        line_id,
        order_id,
        value,
        **{"product_name": "Option", **modifier_keys, **columns},
    )


def update(
    update_id: int, row: dict, minute: int | None = None, deleted: bool = False
) -> dict:
    """Build an update log entry timestamped ``minute`` (default ``update_id``) minutes after noon."""
    updated_at = NOON + timedelta(minutes=update_id if minute is None else minute)
    return {
        "update_id": update_id,
        "updated_at": updated_at,
        "is_deleted": deleted,
        **row,
    }


def make_message(message_id: int, payload: dict | str | None) -> dict:
    text = (
        json.dumps(payload, default=datetime.isoformat)
        if isinstance(payload, dict)
        else payload
    )
    return {"message_id": message_id, "received_at": NOON, "payload": text}


def discounts(*entries: tuple) -> str:
    return json.dumps(
        [{"discount_name": name, "discount_amount": amount} for name, amount in entries]
    )


def promotions(*entries: tuple) -> str:
    """Build a JSON array of promotions from ``(name, amount[, type])`` tuples."""
    fields = ("promotion_name", "promotion_amount", "promotion_type")
    return json.dumps([dict(zip(fields, entry, strict=False)) for entry in entries])


def make_payments_json(*entries: tuple) -> str:
    return json.dumps(
        [{"payment_type_name": name, "amount": amount} for name, amount in entries]
    )


def make_product_master_row(
    sic: str | None, category: str | None, country: str = "ID"
) -> dict:
    return {"sic": sic, "sic_category_1": category, "country": country}


def create_orders_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, schemas.ORDERS, *rows)


def create_lines_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, schemas.LINES, *rows)


def create_df(spark: SparkSession, schema: schemas.Schema, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        _arrow_table(schema, list(rows)), schemas.to_ddl(schema)
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each raw table as a Parquet directory, empty by default, and return ``data_dir``."""
    for name in SCHEMAS:
        append_raw_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def append_raw_file(data_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Atomically append a file to a raw table so a running stream never reads a partial write."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_file = table_dir / ".draft"
    pq.write_table(_arrow_table(SCHEMAS[table], rows), temp_file)
    temp_file.rename(table_dir / f"{uuid4().hex}.parquet")


def _arrow_table(schema: schemas.Schema, rows: list[dict]) -> pa.Table:
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    )
    return pa.Table.from_pylist(rows, arrow_schema)
