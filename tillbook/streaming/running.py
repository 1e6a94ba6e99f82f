"""Start streaming queries."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# State never expires, so it must be stored off-heap and use changelog checkpointing.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = Lock()


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query, applying defaults for settings that the session leaves unset.

    The number of state partitions is permanently fixed when a query first starts. It is
    ``spark.sql.shuffle.partitions`` if set, and otherwise the number of cores.
    """
    num_cores = str(spark.sparkContext.defaultParallelism)
    defaults = {**STATE_STORE_SETTINGS, "spark.sql.shuffle.partitions": num_cores}
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            return writer.start()
        finally:
            # The query now has its own copy of the settings.
            for key in unset_keys:
                spark.conf.unset(key)


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the query last ran, then stop."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()
