"""Joins that handle skewed keys.

Given the ``hot`` keys of one side (see ``skew``), a join salts their rows across many tasks and
replicates the other side's matching rows for each salt. If skew detection found no hot keys, it is
a plain equi-join, which shares its partitioning with adjacent operations on the same key.

A join with no hot key information relies on adaptive query execution (AQE), which is sufficient
when the rows are all distinct. AQE splits a partition only if nothing else depends on the join's
partitioning, so such a join also compares a seeded hash of the key to get its own partitioning.

A join that matches only a small part of a table applies ``bloom_filter`` first, so the rest isn't
shuffled when the keys are too large to broadcast.

AQE sizes tasks by their compressed input, so a join that produces much wider rows would spill.
Such a join sets its partition count explicitly with ``tasks``.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from tillbook.support.skew import SaltCounts, deal, replicate_for_salts

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys. The false positive
# rate is about 1% at 2 million keys and 20% at 10 million.
SIEVE_WORDS = 1 << 19


def attach(
    rows: DataFrame,
    other: DataFrame,
    *keys: str,
    how: str = "left",
    hot: SaltCounts | None = None,
    hot_in_other: SaltCounts | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows`` with ``other`` on ``keys``. Null keys never match."""
    if hot_in_other and how != "inner":
        raise ValueError("only an inner join can split its right side")
    return _salted_join(rows, other, keys, how, hot, hot_in_other, tasks=tasks)


def semi_join(
    rows: DataFrame,
    keys: DataFrame,
    nulls_match: bool = False,
    hot: SaltCounts | None = None,
) -> DataFrame:
    """Return the rows that match one of the distinct ``keys`` on all key columns."""
    return _salted_join(
        rows, keys, keys.columns, "left_semi", hot, nulls_match=nulls_match
    )


def anti_join(
    rows: DataFrame,
    keys: DataFrame,
    nulls_match: bool = False,
    hot: SaltCounts | None = None,
) -> DataFrame:
    """Return the rows that match none of the distinct ``keys``."""
    return _salted_join(
        rows, keys, keys.columns, "left_anti", hot, nulls_match=nulls_match
    )


def bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that may match ``keys``, including null keys, without shuffling ``rows``.

    Rows with the same key are kept or dropped together. An exact match must follow to remove
    false positives.
    """
    return _bloom_filter_join(rows, keys, "left_semi")


def bloom_filter_complement(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that ``bloom_filter`` excludes, none of which match ``keys``."""
    return _bloom_filter_join(rows, keys, "left_anti")


def bloom_semi_join(
    rows: DataFrame, keys: DataFrame, hot: SaltCounts | None = None
) -> DataFrame:
    """Like ``semi_join``, but shuffle only the rows that pass a Bloom filter."""
    return semi_join(bloom_filter(rows, keys), keys, hot=hot)


def bloom_anti_join(
    rows: DataFrame,
    keys: DataFrame,
    nulls_match: bool = False,
    hot: SaltCounts | None = None,
) -> DataFrame:
    """Like ``anti_join``, but scan twice and shuffle only the rows that pass a Bloom filter."""
    false_positives = anti_join(bloom_filter(rows, keys), keys, nulls_match, hot)
    return bloom_filter_complement(rows, keys).union(false_positives)


def distinct_semi_join(
    rows: DataFrame, keys: DataFrame, nulls_match: bool = False
) -> DataFrame:
    """Return the distinct rows that match ``keys``, deduplicating before the join."""
    return semi_join(bloom_filter(rows, keys).distinct(), keys, nulls_match)


def look_up(few: DataFrame, many: DataFrame, *keys: str) -> DataFrame:
    """Like ``attach``, optimized for a small, materialized left side and a large right side.

    A left join can't broadcast its left side. Filtering ``many`` to the required keys first
    lets Spark scan it without a shuffle whenever ``few`` is under the broadcast threshold.
    """
    return attach(few, semi_join(many, few.select(*keys).distinct()), *keys)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _bloom_filter_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join ``rows`` against a broadcast Bloom filter built from ``keys``.

    Each key sets three bits in one word, and a row matches if all of its key's bits are set.
    """
    key_schema = rows.select(*keys.columns).schema
    typed_keys = keys.select(
        *(col(f.name).try_cast(f.dataType).alias(f.name) for f in key_schema)
    )
    word_index, mask = _bloom_word_and_mask(*keys.columns)
    bloom_words = typed_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseOR(mask) == col("_bits")
    )
    return rows.join(broadcast(bloom_words), might_contain, how)


def _bloom_word_and_mask(*keys: str) -> tuple[Column, Column]:
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
        for offset in (40, 46, 52)
    )
    return expr(f"{hash_expr} & {SIEVE_WORDS - 1}"), expr(" | ".join(bit_exprs))


def _salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: SaltCounts | None,
    hot_in_other: SaltCounts | None = None,
    nulls_match: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    salt_cols = []
    if hot:
        rows, other = deal(rows, keys, hot, "_share"), replicate_for_salts(
            other, keys, hot, "_share"
        )
        salt_cols.append("_share")
    if hot_in_other:
        other = deal(other, keys, hot_in_other, "_partner_share")
        rows = replicate_for_salts(rows, keys, hot_in_other, "_partner_share")
        salt_cols.append("_partner_share")

    aliases = {key: f"_other_{key}" for key in (*keys, *salt_cols)}
    equality_op = "<=>" if nulls_match else "="
    conditions = [f"`{key}` {equality_op} `{alias}`" for key, alias in aliases.items()]
    partition_exprs = [f"`{key}`" for key in aliases]
    if hot is None or salt_cols:
        seed = zlib.crc32(" ".join([how, *other.columns]).encode())
        conditions.append(
            f"hash({seed}, `{keys[0]}`) = hash({seed}, `{aliases[keys[0]]}`)"
        )
        partition_exprs.append(f"hash({seed}, `{keys[0]}`)")
    if tasks:
        rows, other = (
            side.repartition(tasks, *map(expr, partition_exprs))
            for side in (rows, other)
        )
    joined = rows.join(
        other.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values(), *salt_cols)
