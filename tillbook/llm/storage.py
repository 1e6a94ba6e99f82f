"""Shared storage helpers for materializing intermediate results and for binary I/O in tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tillbook.support.files import Folder
from tillbook.support.scratch import materialize
from tillbook.support.session import setting


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files."""
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with setting(df.sparkSession, cleanup_key, "true"):
        return materialize(df, label, compression="zstd")


def prepare_output_dir(spark: SparkSession, path: str) -> str:
    """Create the output directory if needed and return its full URI. Raise if it is not empty."""
    output_dir = Folder(spark, path)
    if output_dir.names():
        raise FileExistsError(f"{path} is not empty")
    output_dir.create()
    return output_dir.uri()


def open_file(address: str) -> pa.NativeFile:
    filesystem, path = _resolve_path(address)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(address: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so task retries never expose partial output."""
    filesystem, path = _resolve_path(address)
    tmp_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    try:
        with filesystem.open_output_stream(
            tmp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
    except BaseException:
        filesystem.delete_file(tmp_path)
        raise
    filesystem.move(tmp_path, path)


def _resolve_path(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified, unescaped Hadoop URI to an Arrow filesystem and path."""
    scheme, _, rest = address.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    filesystem, root = _get_filesystem(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


@cache
def _get_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root)
