"""Spark session configuration and library-specific settings."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

TILL_SYSTEM_SETTING = "spark.tillbook.tillSystem"
BATCH_BYTES_SETTING = "spark.tillbook.batchBytes"

SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2,000 shuffle partitions Spark reports only average block sizes, which hides skew
    # from adaptive query execution. This preserves accurate sizes for skewed blocks.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The fact tables have wide plans. Cache their generated code across jobs and micro-batches,
    # and don't record a Python call site for each of their thousands of expression nodes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # JSON with duplicate keys is valid; without this, Spark would treat it as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder configured with ``SETTINGS``.

    The master, memory and shuffle partition count come from the deployment.
    """
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def get_till_system(spark: SparkSession) -> str:
    """Return the deployment's till software name, used as ``userPlatform`` in the fact tables."""
    return spark.conf.get(TILL_SYSTEM_SETTING, "POS")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch in bytes, per table."""
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(16 << 30)))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it when the block exits."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
