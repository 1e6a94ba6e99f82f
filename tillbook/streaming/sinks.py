"""Streaming sinks that write to the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.aggregates import IncrementalAggregate
from tillbook.support.joins import semi_join
from tillbook.support.scratch import materialize, scratch_scope


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that updates table ``name`` by calling ``process_batch`` per micro-batch.

    ``process_batch`` must be idempotent when the last batch is replayed.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch, batch_id)

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .foreachBatch(process_with_cleanup)
    )


def upsert_aggregate(
    aggregate: IncrementalAggregate, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    """Maintain table ``name`` as the aggregate of all distinct rows seen so far.

    Rows are deduplicated with a streaming aggregation rather than ``dropDuplicates``, which has no
    map-side step, so a till that keeps resending one row can't overload a task. A row is new if it
    has been seen at only one batch timestamp.
    """
    table = warehouse.table(name)
    timestamped = aggregate.rows.withColumn("batch_time", current_timestamp())
    deduplicated = timestamped.groupBy(*aggregate.rows.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch is still computed to restore the state, but isn't applied twice.
        increment = materialize(
            aggregate.combine(aggregate.contribution(batch.filter("is_new"))), "tally"
        )
        keys = increment.select(*table.layout.key)
        label = f"batch {batch_id}"
        if not table.exists():
            table.append(increment, label)
        elif table.latest().label != label:
            existing = semi_join(table.read(), keys, nulls_match=True)
            table.replace_keys(
                keys, aggregate.combine(existing.unionByName(increment)), label
            )

    return for_each_batch(deduplicated, warehouse, name, process_batch)
