"""Parse raw point-of-sale messages into typed orders and lines."""

from __future__ import annotations

from collections.abc import Collection
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    posexplode,
    schema_of_variant,
    to_json,
    when,
)

from tillbook.functions import json_lists
from tillbook.sources import schemas
from tillbook.sources.schemas import Schema

LOADED = "loaded"
SUPERSEDED = "superseded"

_LINE_FIELDS: Schema = {
    name: dtype for name, dtype in schemas.LINES.items() if name != "order_id"
}
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def parse_messages(feed: DataFrame) -> DataFrame:
    """Parse each distinct message into a row with the raw order columns, ``lines`` and ``fault``.

    ``fault`` is null for valid messages. Only invalid messages keep their ``payload``.
    """
    fields = _build_parse_schema(schemas.ORDERS, schemas.ORDER_JSON_ARRAY_COLUMNS)
    parsed = json_lists.parse_json_strict(col("payload"), "variant")
    return (
        feed.select(*schemas.FEED)
        .distinct()
        .withColumn(
            "message", parsed.try_cast(f"struct<{fields}, lines: array<variant>>")
        )
        .select("*", *_order_columns())
        .withColumn("fault", _rejection_reason())
        .select(
            "message_id",
            "received_at",
            "fault",
            when(col("fault").isNotNull(), col("payload")).alias("payload"),
            *schemas.ORDERS,
            "message.lines",
            coalesce(array_size("message.lines"), lit(0))
            .cast("bigint")
            .alias("line_count"),
        )
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages as they were received, each with its rejection ``reason``."""
    rejected = messages.filter(col("fault").isNotNull())
    return rejected.select(*schemas.FEED, col("fault").alias("reason"))


def get_latest_valid_messages(messages: DataFrame) -> DataFrame:
    """Return the latest valid message for each order."""
    return messages.join(_get_latest_valid_ids(messages), "message_id", "left_semi")


def get_message_outcomes(messages: DataFrame) -> DataFrame:
    """Return each message's processing outcome, with summary columns for valid messages."""
    is_valid = col("fault").isNull()
    latest_ids = _get_latest_valid_ids(messages).withColumn("verdict", lit(LOADED))
    summary_columns = (
        "order_id",
        "outlet_id",
        "order_date",
        "status",
        "total_amount",
        "line_count",
    )
    return messages.join(latest_ids, "message_id", "left").select(
        "message_id",
        coalesce("fault", "verdict", lit(SUPERSEDED)).alias("outcome"),
        *(when(is_valid, col(name)).alias(name) for name in summary_columns),
    )


def explode_message_lines(messages: DataFrame) -> DataFrame:
    """Explode each message's lines into rows with the raw line columns and a 1-based line number.

    An entry without an id keeps its JSON text in ``rejected_entry``, which is null otherwise.
    """
    line_schema = (
        f"struct<{_build_parse_schema(_LINE_FIELDS, schemas.LINE_JSON_ARRAY_COLUMNS)}>"
    )
    entries = messages.select(
        "message_id", "order_id", posexplode("lines").alias("index", "entry")
    )
    typed_lines = entries.withColumn("line", col("entry").try_cast(line_schema)).select(
        "*", *_line_columns()
    )
    is_missing_id = coalesce("order_detail_id", lit("")) == ""
    return typed_lines.select(
        "message_id",
        (col("index") + 1).alias("line_number"),
        *schemas.LINES,
        when(is_missing_id, to_json("entry")).alias("rejected_entry"),
    )


def _get_latest_valid_ids(messages: DataFrame) -> DataFrame:
    valid = messages.filter(col("fault").isNull())
    return (
        valid.groupBy("order_id")
        .agg(F.max("message_id").alias("message_id"))
        .drop("order_id")
    )


def _build_parse_schema(schema: Schema, array_columns: Collection[str]) -> str:
    """Build the DDL fields for JSON parsing, with permissive types that preserve invalid values."""

    def get_parse_type(name: str) -> str:
        if name in array_columns:
            return "array<variant>"
        return "string" if schema[name] == "timestamp_ntz" else "variant"

    return ", ".join(f"{name}: {get_parse_type(name)}" for name in schema)


def _typed_columns(
    struct_name: str, schema: Schema, array_columns: Collection[str]
) -> tuple[Column, ...]:
    converters = {
        "string": json_lists.as_text,
        "double": json_lists.as_amount,
        "timestamp_ntz": lambda text: when(
            text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
        ),
    }
    return tuple(
        (to_json if name in array_columns else converters[dtype])(
            col(f"{struct_name}.{name}")
        ).alias(name)
        for name, dtype in schema.items()
    )


@cache
def _order_columns() -> tuple[Column, ...]:
    return _typed_columns("message", schemas.ORDERS, schemas.ORDER_JSON_ARRAY_COLUMNS)


@cache
def _line_columns() -> tuple[Column, ...]:
    return _typed_columns("line", _LINE_FIELDS, schemas.LINE_JSON_ARRAY_COLUMNS)


@cache
def _rejection_reason() -> Column:
    def is_malformed(name: str) -> Column:
        return (
            col(f"message.{name}").try_cast("string").isNotNull() & col(name).isNull()
        )

    id_is_string = schema_of_variant("message.order_id").eqNullSafe("STRING")
    amount_columns = (
        name for name, dtype in schemas.ORDERS.items() if dtype == "double"
    )
    return (
        when(col("message").isNull(), "unreadable")
        .when(~id_is_string | (col("order_id") == ""), "no_order_id")
        .when(col("order_date").isNull() | is_malformed("closed_date"), "bad_date")
        .when(reduce(or_, map(is_malformed, amount_columns)), "bad_amount")
    )
