"""Read raw tables as streams."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources import schemas
from tillbook.sources.raw import SCHEMAS, RawTables
from tillbook.sources.tables import TableLayout, Table
from tillbook.sources.warehouse import Warehouse
from tillbook.support.files import Folder, data_files
from tillbook.support.parallel import run_in_parallel
from tillbook.support.session import get_batch_bytes

# Approximate minimum number of batches per backlog, so an interruption loses only part of the work.
BACKLOG_BATCHES = 3

_ROWS_PER_CHUNK = 100_000


def read_stream(
    raw: RawTables, warehouse: Warehouse, table: str, max_bytes: int | None = None
) -> DataFrame:
    """Read a raw table as a stream with its declared schema.

    Each batch reads whole files, up to ``max_bytes`` (by default ``get_batch_bytes``). A folder is
    streamed in place, so files that arrive later are picked up. Spark can't stream from a single
    file, so a single-file table is copied into the warehouse once, split into several files.
    """
    folder = _resolve_source_folder(raw, warehouse, table)
    return _read_file_stream(
        raw, table, folder, max_bytes or get_batch_bytes(raw.spark)
    )


def read_backlogs(
    raw: RawTables, warehouse: Warehouse, *tables: str
) -> list[DataFrame]:
    """Like ``read_stream``, but split each backlog into several batches for a catch-up run."""

    def read_backlog(table: str) -> DataFrame:
        folder = _resolve_source_folder(raw, warehouse, table)
        total_bytes = data_files(raw.spark, folder).agg(F.sum("length")).first()[0] or 0
        max_bytes = min(get_batch_bytes(raw.spark), total_bytes // BACKLOG_BATCHES + 1)
        return _read_file_stream(raw, table, folder, max_bytes)

    return run_in_parallel(
        raw.spark, *(partial(read_backlog, table) for table in tables)
    )


def _read_file_stream(
    raw: RawTables, table: str, folder: str, max_bytes: int
) -> DataFrame:
    reader = raw.spark.readStream.schema(schemas.to_ddl(SCHEMAS[table]))
    return reader.option("maxBytesPerTrigger", max_bytes).parquet(folder)


def _resolve_source_folder(raw: RawTables, warehouse: Warehouse, table: str) -> str:
    if not Folder(raw.spark, raw.path(table)).is_file():
        return raw.path(table)
    chunked_table = Table(raw.spark, f"{warehouse.folder}/stream_sources/{table}")
    fingerprint = raw.fingerprint(table)
    if not chunked_table.exists():
        df = raw.read(table)
        Table(raw.spark, chunked_table.path, _build_chunked_layout(df.count())).publish(
            df, fingerprint
        )
    elif chunked_table.latest().source != fingerprint:
        raise ValueError(
            f"{raw.path(table)} changed under a stream; deliver new rows as a folder"
        )
    return chunked_table.paths()[0]


def _build_chunked_layout(num_rows: int) -> TableLayout:
    """Build a layout that splits rows, in read order, into an equal number of files per batch."""
    files_per_batch = max(1, math.ceil(num_rows / BACKLOG_BATCHES / _ROWS_PER_CHUNK))
    return TableLayout(
        rows_per_file=math.ceil(num_rows / (files_per_batch * BACKLOG_BATCHES))
    )
