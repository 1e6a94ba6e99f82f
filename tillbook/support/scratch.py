"""Store intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.support.files import Folder

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)


def create_scratch_folder(
    spark: SparkSession, purpose: str, scoped: bool = True
) -> str:
    """Make an empty folder under ``spark.checkpoint.dir``, or else under the SQL warehouse.

    It lasts until the application ends or, if ``scoped``, the enclosing ``scratch_scope`` does.
    """
    folder = Folder(
        spark, f"{_get_scratch_root(spark)}/tillbook-{purpose}-{uuid4().hex}"
    )
    folder.create()
    tracked_folders = _scoped_folders.get()
    if scoped and tracked_folders is not None:
        tracked_folders.append(folder)
    else:
        folder.remove_on_exit()
    return folder.path


def materialize(df: DataFrame, purpose: str, **write_options: str) -> DataFrame:
    """Compute ``df`` once, write it to a scratch folder as Parquet and read it back.

    Besides truncating the lineage, this gives Spark the result's actual size, so a later join
    broadcasts it only when it is under the session's broadcast threshold.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    df.write.options(**write_options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders created inside the block and delete them on exit."""
    tracked_folders: list[Folder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return root.rstrip("/")
