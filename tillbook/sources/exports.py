"""Extracts for analysts, each a plain Parquet directory at a fixed path that any tool can read."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.support.files import Folder

_LABEL = "_label"


class Export:
    """An extract at ``<parent_dir>/<name>``, written to a staging directory and then swapped in.

    The previous extract is moved to ``<parent_dir>/_unused`` for a retention policy to expire.
    The swap is only as atomic as a directory rename on the underlying storage.
    """

    def __init__(self, spark: SparkSession, parent_dir: str, name: str) -> None:
        self.spark = spark
        self.path = f"{parent_dir}/{name}"
        self._folder = Folder(spark, self.path)
        self._aside = Folder(spark, f"{parent_dir}/_unused/{name}")

    def exists(self) -> bool:
        return self._folder.has(_LABEL)

    def label(self) -> str | None:
        return self._folder.read_text(_LABEL) if self.exists() else None

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def publish(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the extract with ``df`` and return a DataFrame over the written files."""
        if self._folder.names() and not self.exists():
            raise FileExistsError(f"{self.path} holds something other than an extract")
        staging_dir = Folder(self.spark, f"{self._aside.path}/{uuid4().hex}")
        df.write.parquet(staging_dir.path)
        staging_dir.create_text(_LABEL, label)
        if self._folder.exists():
            self._folder.move_to(f"{self._aside.path}/{uuid4().hex}")
        staging_dir.move_to(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def paths(self) -> list[str]:
        return [self.path]

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded extracts and incomplete writes."""
        return [f"{self._aside.path}/{name}" for name in self._aside.names()]
