"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Generate a key for each signature chunk and combination of allowed mismatches. Signatures within
   the radius always share a key, so comparing within buckets yields the exact signature clusters.
3. Verify the candidate pairs in each cluster against the full sets of 64-bit shingle hashes.

A false negative occurs only when a similar pair's signatures fall outside the radius, with
probability bounded by ``SimilarityConfig.miss_chance``. Buckets, clusters and candidate lists are
never truncated.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, greatest, lit, struct

from tillbook.llm.arrays import to_binary_array, to_byte_buffer, sizes_to_offsets
from tillbook.llm.components import assign_component
from tillbook.llm.linking import link_within_groups
from tillbook.llm.minhash import SimilarityConfig
from tillbook.llm.storage import stored
from tillbook.llm.workers import Columns, sanitize_text, with_computed_columns
from tillbook.support.joins import attach, anti_join, semi_join
from tillbook.support.session import get_shuffle_partitions

# Capacity of one block in a comparison tile: BLOCK_ROWS documents, or fewer when documents have
# more than SHINGLES_PER_ROW shingles.
BLOCK_ROWS = 1024
SHINGLES_PER_ROW = 512

_DEFAULT_CONFIG = SimilarityConfig()


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = _DEFAULT_CONFIG,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each (doc_id, text) input row.

    ``component_id`` is the smallest doc_id in the connected component, and that document is kept.
    Texts that are null or have no words never match. Rows with a null doc_id never match either,
    and are kept with a null component. Rows that share a doc_id are treated as one document with
    the matches of all their texts. Other columns are ignored.
    """
    texts = documents.select(
        col("doc_id").cast("long").alias("node"), sanitize_text().alias("text")
    )
    schema = "n_shingles long, set_digest binary, signature binary"
    with_sketches = with_computed_columns(
        texts, col("text"), schema, lambda: partial(_compute_sketches, similarity)
    )
    sketches = stored(with_sketches.drop("text"), "sketches")

    valid_sketches = sketches.filter("n_shingles > 0 AND node IS NOT NULL")
    first_sketch = F.min(struct("node", "n_shingles", "signature")).alias("first")
    distinct_sets = stored(
        valid_sketches.groupBy("set_digest").agg(
            first_sketch, count("*").alias("n_copies")
        ),
        "distinct-sets",
    )
    representatives = distinct_sets.select("first.*")
    duplicate_sets = distinct_sets.filter("n_copies > 1").selectExpr(
        "set_digest", "first.node AS original"
    )
    duplicate_edges = attach(
        valid_sketches, duplicate_sets, "set_digest", how="inner"
    ).select("node", "original")

    candidates = _build_candidate_clusters(representatives, similarity, block_rows)
    shingle_sets = _build_shingle_sets(
        semi_join(texts, candidates.select("node")), similarity
    )
    components = link_within_groups(
        candidates, shingle_sets, similarity.confirmed, also=duplicate_edges
    )
    return assign_component(sketches, components, "node", "component_id").selectExpr(
        "node AS doc_id", "n_shingles", "component_id", "node <=> component_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = _DEFAULT_CONFIG
) -> DataFrame:
    """Drop near duplicates and return the remaining rows, deduplicated on (doc_id, text)."""
    status_counts = (
        find_near_duplicates(documents, similarity).groupBy("doc_id", "kept").count()
    )
    duplicates = stored(status_counts.filter("NOT kept OR count > 1"), "duplicates")
    repeated_id_rows = semi_join(
        documents, stored(duplicates.filter("kept").select("doc_id"), "repeats")
    )
    unique_rows = anti_join(documents, duplicates.select("doc_id"))
    return unique_rows.unionByName(repeated_id_rows.dropDuplicates(["doc_id", "text"]))


def find_shared_buckets(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return group (index key), node, leader and size for keys shared by multiple signatures."""
    # Repartition because the signature files are small relative to the keys they explode into.
    n_partitions = get_shuffle_partitions(signatures.sparkSession)
    with_keys = with_computed_columns(
        signatures.select("node", "signature").repartition(n_partitions, "node"),
        col("signature"),
        "keys array<long>",
        lambda: partial(_index_keys, similarity),
        slice_size=1 << 19,
    )
    index_entries = with_keys.select(explode("keys").alias("group"), "node")
    buckets = index_entries.groupBy("group").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    shared_buckets = stored(buckets.filter("size > 1"), "buckets")
    return stored(
        attach(index_entries, shared_buckets, "group", how="inner"), "bucket-members"
    )


def merge_overlapping_buckets(buckets: DataFrame) -> DataFrame:
    """Merge buckets with the same leader, unless that increases the number of candidate pairs.

    Near duplicates share most of their buckets and would otherwise be compared once per bucket.
    A member's ``size`` becomes the sum over the merged buckets.
    """
    pair_counts = buckets.groupBy("leader", "node").agg(
        expr("sum(double(size)) AS pairs")
    )
    merge_flags = pair_counts.groupBy("leader").agg(
        expr("pow(count(*), 2) <= sum(pairs) AS merged")
    )
    merged = (
        attach(buckets, merge_flags, "leader")
        .groupBy(expr("if(merged, leader, group) AS group"), "node", "leader")
        .agg(F.sum("size").alias("size"))
    )
    return stored(merged, "merged-buckets")


def cluster_signatures(
    buckets: DataFrame,
    signatures: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the connected components formed by all signature pairs within the radius.

    ``buckets`` comes from ``find_shared_buckets``. Only merged and multi-block buckets are compared
    against their leader first, since a small bucket needs just one tile anyway.
    """
    leader = expr(f"if(group = leader OR size > {block_rows}, leader, NULL) AS leader")
    members = buckets.select(
        "group", "node", leader, lit(1 / block_rows).alias("weight")
    )
    payloads = signatures.selectExpr("node", "signature AS payload")
    return link_within_groups(members, payloads, similarity.within_radius)


def _build_candidate_clusters(
    sketches: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Build one candidate group per signature cluster. The leader is the member with the largest
    total bucket size, as it is closest to the source text that the others were copied from.
    """
    buckets = merge_overlapping_buckets(find_shared_buckets(sketches, similarity))
    clusters = cluster_signatures(buckets, sketches, similarity, block_rows)
    node_attributes = (
        clusters.selectExpr("explode(array(node, component)) AS node", "component")
        .unionByName(buckets.select("node", "size"), allowMissingColumns=True)
        .unionByName(sketches.select("node", "n_shingles"), allowMissingColumns=True)
    )
    effective_rows = greatest(lit(1), F.max("n_shingles") / SHINGLES_PER_ROW)
    members = (
        node_attributes.groupBy("node")
        .agg(
            F.max("component").alias("group"),
            F.sum("size").alias("centrality"),
            (effective_rows / block_rows).alias("weight"),
        )
        .filter("group IS NOT NULL")
    )
    leaders = members.groupBy("group").agg(
        expr("max(struct(centrality, node)).node AS leader")
    )
    return stored(attach(members, leaders, "group").drop("centrality"), "candidates")


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    pack = partial(_pack_shingle_sets, similarity)
    shingle_sets = with_computed_columns(
        texts.distinct(), col("text"), "payload binary", lambda: pack
    )
    return stored(shingle_sets.drop("text"), "shingle-sets")


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> Columns:
    shingle_sets = similarity.shingle_sets(texts)
    offsets = np.arange(len(shingle_sets) + 1) * similarity.length
    return {
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "set_digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        "signature": to_binary_array(
            similarity.signatures(shingle_sets).ravel(), offsets
        ),
    }


def _index_keys(similarity: SimilarityConfig, signatures: pa.Array) -> Columns:
    keys = similarity.index_keys(
        to_byte_buffer(signatures)[0].reshape(-1, similarity.length)
    )
    offsets = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
    return {"keys": pa.ListArray.from_arrays(offsets, keys.ravel())}


def _pack_shingle_sets(similarity: SimilarityConfig, texts: pa.Array) -> Columns:
    shingle_sets = similarity.shingle_sets(texts)
    return {
        "payload": to_binary_array(
            np.concatenate(shingle_sets), sizes_to_offsets(list(map(len, shingle_sets)))
        )
    }
