"""Detect skewed (hot) keys, which have too many rows for one task, using row counts.

Adaptive query execution measures partitions in compressed bytes, and duplicate rows compress to
almost nothing. It would therefore miss skew caused by a till repeatedly resending the same row.

Keys are identified by their ``key_hash``. A hash collision only causes both keys to be salted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillbook.support.session import get_shuffle_partitions

# Maps the hash of each hot key to its number of salt buckets.
SaltCounts = Mapping[int, int]

# A key is hot if it would fill over a quarter of a partition and has enough rows to justify salting.
HOT_KEYS_PER_PARTITION = 4
MIN_HOT_ROWS = 1000

# Sorting this many fact table rows takes about 250 MB.
ROWS_PER_TASK = 200_000


def key_hash(*keys: Column | str) -> Column:
    return xxhash64(*keys)


def max_hot_keys(spark: SparkSession) -> int:
    """Return the maximum number of hot values a key can have, regardless of table size."""
    return HOT_KEYS_PER_PARTITION * get_shuffle_partitions(spark)


def tasks_for(spark: SparkSession, n_rows: int) -> int | None:
    """Return the task count to sort ``n_rows`` wide rows in memory, or None if the default suffices."""
    required_tasks = -(-n_rows // ROWS_PER_TASK)
    default_tasks = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return required_tasks if required_tasks > default_tasks else None


def compute_salt_counts(
    spark: SparkSession, counts: Iterable[tuple[int, int]], total: int
) -> SaltCounts:
    """Compute hot key salt counts from (hash, row count) pairs for a table of ``total`` rows.

    Salt buckets are hash partitioned, so they must be much smaller than a partition to spread evenly.
    """
    threshold = max(MIN_HOT_ROWS, -(-total // max_hot_keys(spark)))
    return {
        key: 4 << (n_rows // threshold).bit_length()
        for key, n_rows in counts
        if n_rows > threshold
    }


def find_hot_keys(df: DataFrame, *keys: str | Sequence[str]) -> SaltCounts:
    """Find the hot values of each single or composite key in one scan of the key columns."""
    spark = df.sparkSession
    hashes = [key_hash(key) if isinstance(key, str) else key_hash(*key) for key in keys]
    # Every row is also counted under null, so the top counts include the total row count.
    counts = df.select(explode(array(lit(None), *hashes))).groupBy("col").count()
    top_counts = dict(
        counts.orderBy(desc("count")).take(len(keys) * max_hot_keys(spark) + 1)
    )
    total = top_counts.pop(None, 0)
    return compute_salt_counts(spark, top_counts.items(), total)


def increase_salt_counts(hot: SaltCounts) -> SaltCounts:
    """Increase the salt counts for a table with too few non-skewed rows left to balance the tasks."""
    return {key: 8 * count for key, count in hot.items()}


def deal(df: DataFrame, keys: Sequence[str], hot: SaltCounts, name: str) -> DataFrame:
    """Add the salt column ``name``, assigned round-robin for hot keys and 0 otherwise.

    Rows are sorted within partitions first so that a retried task assigns the same salts.
    """
    salt_count = _lookup_salt_count(keys, hot)
    sorted_df = df.sortWithinPartitions(when(salt_count > 1, xxhash64(*df.columns)))
    row_index = monotonically_increasing_id() + spark_partition_id()
    return sorted_df.withColumn(name, (row_index % salt_count).cast("int"))


def replicate_for_salts(
    df: DataFrame, keys: Sequence[str], hot: SaltCounts, name: str
) -> DataFrame:
    """Replicate each row once per salt of its key, to join with a DataFrame salted by ``deal``."""
    return df.withColumn(
        name, explode(sequence(lit(0), _lookup_salt_count(keys, hot) - 1))
    )


def sum_over_key(df: DataFrame, key: str, hot: SaltCounts, *columns: str) -> DataFrame:
    """Replace ``columns`` by their sums over all rows with the same ``key``.

    Rows with hot keys are spread over all partitions and joined to their broadcast sums, which
    have at most ``max_hot_keys`` rows.
    """
    window_sums = {name: F.sum(name).over(Window.partitionBy(key)) for name in columns}
    if not hot:
        return df.withColumns(window_sums)
    is_hot = _lookup_salt_count([key], hot) > 1
    hot_sums = df.filter(is_hot).groupBy(col(key).alias("_hot_key"))
    hot_sums = broadcast(hot_sums.agg(*(F.sum(name).alias(name) for name in columns)))
    hot_df = (
        df.filter(is_hot)
        .drop(*columns)
        .repartition(get_shuffle_partitions(df.sparkSession))
    )
    joined_df = hot_df.join(hot_sums, expr(f"`{key}` <=> _hot_key")).drop("_hot_key")
    return df.filter(~is_hot).withColumns(window_sums).unionByName(joined_df)


def _lookup_salt_count(keys: Sequence[str], hot: SaltCounts) -> Column:
    """Return the salt count for each row's key, or 1 if the key is not hot.

    Counts are powers of two, so a few set lookups cover any number of hot keys.
    """
    hashes_by_count = defaultdict(list)
    for hash_value, count in hot.items():
        hashes_by_count[count].append(hash_value)
    cases = (
        when(key_hash(*keys).isin(hashes), count)
        for count, hashes in hashes_by_count.items()
    )
    return coalesce(*cases, lit(1))
