"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the old data before the new data is complete, so an interrupted job
loses data. Here each write goes to a new folder, and a small versioned commit file then lists the
folders and files that make up the table::

    <table>/data/write=<id>/part-*.parquet
    <table>/commits/0000000001.json

Updates are copy-on-write: files containing affected rows are rewritten and swapped in one commit,
so a read is always a single scan. Data files are never modified or deleted. A table supports only
one writer at a time.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillbook.support.files import Folder
from tillbook.support.joins import distinct_semi_join, bloom_anti_join, bloom_filter
from tillbook.support.parallel import run_in_parallel
from tillbook.support.scratch import materialize, scratch_scope
from tillbook.support.skew import find_hot_keys

# Most of the stored data is hexadecimal IDs, which Spark's default codec doesn't compress.
_CODEC = "zstd"

_FILE_PATH_EXPR = "_metadata.file_path AS file"


@dataclass(frozen=True)
class TableLayout:
    """Storage layout of a table.

    ``key`` lists the upsert key columns; keys need not be unique. ``cluster_by`` colocates rows
    with the same value so that filters can skip files, and requires a shuffle. ``partition_by``
    creates one folder per value. ``sort_by`` sorts new rows within each file, without a shuffle,
    so that filters can skip pages; those rows are only clustered during compaction.
    ``rows_per_file``, if set, limits the number of rows in each file.
    """

    key: tuple[str, ...] = ()
    cluster_by: str | None = None
    partition_by: str | None = None
    sort_by: str | None = None
    rows_per_file: int | None = None


_DEFAULT_LAYOUT = TableLayout()


@dataclass(frozen=True)
class Commit:
    """Metadata for one version of a table.

    ``label`` identifies the latest write. ``edition`` and ``source`` are the version and label of
    the latest full overwrite by ``publish``; other writes leave them unchanged.
    """

    version: int = 0
    paths: Sequence[str] = ()
    schema: str = ""
    label: str | None = None
    edition: int = 0
    source: str | None = None


class Table:
    """A versioned Parquet table.

    Every write takes a ``label``, which lets a restarted job detect that it was already committed.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout = _DEFAULT_LAYOUT
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self._data = f"{path}/data"
        self._commits = Folder(spark, f"{path}/commits")

    def exists(self) -> bool:
        return self._has_version(1)

    def latest(self) -> Commit:
        """Return the latest commit, or an empty commit with version 0 if there is none."""
        # Versions are contiguous, so an exponential search avoids listing a long commit history.
        low, high = 0, 1
        while self._has_version(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._has_version(mid) else (low, mid)
        if not low:
            return Commit()
        return Commit(**json.loads(self._commits.read_text(_commit_file_name(low))))

    def read(self) -> DataFrame:
        """Return a snapshot of the table; later writes don't affect the returned DataFrame."""
        commit = self.latest()
        if not commit.version:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return self._scan(commit)

    def publish(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the entire table."""
        version = self.latest().version
        base = Commit(
            version, schema=df.schema.json(), edition=version + 1, source=label
        )
        self._commit(base, df, label)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows to the table."""
        self._commit(self._latest_for(df), df, label)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Insert rows, replacing all existing rows with the same keys."""
        with scratch_scope():
            df = materialize(df, "new-rows") if self.exists() else df
            self.replace_keys(df.select(*self.layout.key), df, label)

    def replace_keys(
        self, keys: DataFrame, df: DataFrame, label: str | None = None
    ) -> None:
        """Delete all existing rows that match ``keys`` and insert ``df``."""
        key_cols = self.layout.key
        base = self._latest_for(df)
        if not base.version:
            self._commit(base, df, label)
            return

        keys = keys.toDF(*key_cols)
        key_files = self._scan(base, _FILE_PATH_EXPR).select(*key_cols, "file")
        hot_keys = find_hot_keys(bloom_filter(key_files, keys), key_cols)

        def drop_stale(existing: DataFrame, stale: DataFrame) -> DataFrame:
            return bloom_anti_join(
                existing, stale.select(*key_cols), nulls_match=True, hot=hot_keys
            )

        matched_keys = distinct_semi_join(key_files, keys, nulls_match=True)
        with scratch_scope():
            self._replace(
                base, materialize(matched_keys, "stale-keys"), drop_stale, df, label
            )

    def replace_where(
        self, condition: str, df: DataFrame, label: str | None = None
    ) -> None:
        """Replace existing rows that match a SQL condition with the matching rows of ``df``."""
        base = self._latest_for(df)
        df = df.filter(condition)
        if not base.version:
            self._commit(base, df, label)
            return
        stale = self._scan(base, _FILE_PATH_EXPR).filter(condition)
        keep_condition = f"({condition}) IS NOT TRUE"
        self._replace(
            base, stale, lambda existing, _: existing.filter(keep_condition), df, label
        )

    def compact(self) -> None:
        """Rewrite the table as one folder of well-sized files that any Parquet reader can load."""
        base = self.latest()
        df = self._scan(base).hint("rebalance", *filter(None, [self.layout.sort_by]))
        self._commit(replace(base, paths=()), df, base.label)

    def paths(self) -> list[str]:
        """Return the current data folders and files: one folder after a publish or compaction."""
        return [f"{self._data}/{path}" for path in self.latest().paths]

    def unused_folders(self) -> list[str]:
        """Return the folders of old versions and uncommitted writes, for retention cleanup."""
        referenced = {path.partition("/")[0] for path in self.latest().paths}
        all_folders = Folder(self.spark, self._data).names()
        return [
            f"{self._data}/{name}" for name in all_folders if name not in referenced
        ]

    def _replace(
        self,
        base: Commit,
        stale: DataFrame,
        drop_stale: Callable[[DataFrame, DataFrame], DataFrame],
        df: DataFrame,
        label: str | None,
    ) -> None:
        """Rewrite each ``file`` listed in ``stale`` using ``drop_stale``, and insert ``df``."""

        def read_retained_rows(files: Sequence[str], folder: str = "") -> DataFrame:
            existing = self._scan(
                replace(base, paths=sorted(map(_to_relative_path, files)))
            )
            return drop_stale(existing, stale.filter(col("file").contains(folder)))

        files = [row.file for row in stale.select("file").distinct().collect()]
        affected_files = set(map(_to_relative_path, files))
        affected_dirs = {
            file.partition("/")[0] for file in affected_files
        }.intersection(base.paths)
        sibling_files = (
            self._scan(replace(base, paths=sorted(affected_dirs))).inputFiles()
            if affected_dirs
            else ()
        )
        retained_paths = sorted(
            {*base.paths, *map(_to_relative_path, sibling_files)}
            - affected_dirs
            - affected_files
        )
        if files and self.layout.partition_by and not self.layout.cluster_by:
            retained_paths.append(self._copy_by_folder(files, read_retained_rows))
        elif files:
            df = read_retained_rows(files).union(df)
        self._commit(replace(base, paths=retained_paths), df, label)

    def _copy_by_folder(
        self, files: Sequence[str], read_rows: Callable[[Sequence[str], str], DataFrame]
    ) -> str:
        """Write each partition separately to avoid a sort that would spill to disk."""
        write_dir = _new_write_dir_name()
        files_by_partition = defaultdict(list)
        for file in files:
            files_by_partition[file.split("/")[-2]].append(file)

        def copy_partition(folder: str) -> None:
            df = read_rows(files_by_partition[folder], folder).drop(
                self.layout.partition_by
            )
            df.write.parquet(
                f"{self._data}/{write_dir}/{unquote(folder)}", compression=_CODEC
            )

        run_in_parallel(
            self.spark,
            *(partial(copy_partition, folder) for folder in files_by_partition),
        )
        return write_dir

    def _scan(self, commit: Commit, *extra_exprs: str) -> DataFrame:
        schema = StructType.fromJson(json.loads(commit.schema))
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        df = reader.parquet(*(f"{self._data}/{path}" for path in commit.paths))
        return df.selectExpr(*(f"`{name}`" for name in schema.names), *extra_exprs)

    def _commit(self, base: Commit, df: DataFrame, label: str | None) -> None:
        """Write ``df`` and commit it, along with the paths in ``base``, as the next version."""
        write_dir = _new_write_dir_name()
        partition_col = self.layout.partition_by
        if self.layout.cluster_by:
            # Rebalancing coalesces low-volume days and splits a skewed day across many tasks.
            df = df.hint("rebalance", self.layout.cluster_by)
        if self.layout.sort_by:
            df = df.sortWithinPartitions(
                *filter(None, [partition_col, self.layout.sort_by])
            )
        writer = df.write
        if self.layout.rows_per_file:
            writer = writer.option("maxRecordsPerFile", self.layout.rows_per_file)
        writer.parquet(
            f"{self._data}/{write_dir}", partitionBy=partition_col, compression=_CODEC
        )
        commit = replace(
            base, version=base.version + 1, paths=[*base.paths, write_dir], label=label
        )
        self._commits.create_text(
            _commit_file_name(commit.version), json.dumps(asdict(commit))
        )

    def _latest_for(self, df: DataFrame) -> Commit:
        """Return the base commit for writing ``df``, after validating that the schemas match."""
        commit = self.latest()
        if not commit.version:
            return Commit(schema=df.schema.json())
        table_schema = StructType.fromJson(json.loads(commit.schema)).simpleString()
        if table_schema != df.schema.simpleString():
            raise ValueError(
                f"{self.path} holds {table_schema}, not {df.schema.simpleString()}"
            )
        return commit

    def _has_version(self, version: int) -> bool:
        return self._commits.has(_commit_file_name(version))


def _new_write_dir_name() -> str:
    return f"write=w{uuid4().hex}"


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _to_relative_path(file_uri: str) -> str:
    return "write=" + unquote(file_uri).rpartition("/write=")[2]
