"""Helpers for running this package's Python code in Spark tasks on slices of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from tillbook.support.files import Folder
from tillbook.support.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, pa.Array]

SLICE_BYTES = 2 << 20


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute_factory: Callable[[], Callable[[pa.Array], Columns]],
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema``, computing them from ``input_col``.

    Each task calls ``compute_factory`` once and applies the returned function to each slice of
    values. Only ``input_col`` leaves the JVM, and no shuffle is needed.
    """
    _distribute_library(df.sparkSession.sparkContext)
    output_schema = StructType.fromDDL(schema)
    names = output_schema.names

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = None
        for values in batches:
            compute = compute or compute_factory()
            for row_slice in iter_slices(values, slice_size):
                columns = compute(values[row_slice])
                yield pa.StructArray.from_arrays(
                    [columns[name] for name in names], names
                )
                # Workers are reused across tasks and would otherwise retain their peak memory.
                pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for a filter on its result.
    result_col = arrow_udf(compute_slices, output_schema).asNondeterministic()(
        input_col
    )
    struct_df = df.withColumn(names[0], result_col)
    return struct_df.withColumns({name: struct_df[names[0]][name] for name in names})


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Distribute this library to the executors, then apply ``function`` with ``mapInArrow``."""
    _distribute_library(df.sparkSession.sparkContext)
    return df.mapInArrow(function, schema)


def iter_slices(values: pa.Array, max_size: int) -> Iterator[slice]:
    """Yield slices of up to ``max_size`` bytes or list items; an oversized value gets its own."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_size, "right")),
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by an integer ``key`` so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


@cache
def _distribute_library(context: SparkContext) -> None:
    """Ship the library's source to the executors, unless it was submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    folder = Folder(spark, create_scratch_folder(spark, "source", scoped=False))
    folder.create_file("tillbook-source.zip", zip_buffer.getvalue())
    context.addPyFile(f"{folder.uri()}/tillbook-source.zip")
