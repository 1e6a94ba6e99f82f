"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows_equal, sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    generate_text,
    run_sql,
    table,
)
from tests.llm.test_components import reference_components
from tillbook.llm import near_duplicates, queries, statements
from tillbook.llm.minhash import SimilarityConfig


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_within_radius_always_share_an_index_key(chunk_errors):
    config = SimilarityConfig(85, chunk_errors=chunk_errors)
    rng = np.random.default_rng(0)
    chunks = np.array_split(np.arange(config.length), config.n_chunks)
    for _ in range(100):
        # Worst case: exceed the error limit by one in as many chunks as the radius allows.
        error_positions = [
            rng.permutation(chunk)[: chunk_errors + 1] for chunk in chunks
        ]
        pair = np.tile(rng.integers(0, 256, config.length, np.uint8), (2, 1))
        pair[1, rng.permutation(np.concatenate(error_positions))[: config.radius]] ^= 1
        left_keys, right_keys = config.index_keys(pair)
        assert (left_keys == right_keys).any()


def test_signature_distance_estimates_jaccard_distance():
    config = SimilarityConfig(85)
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, (2000, 200), np.uint64)
    left, right = (
        config.signatures(list(shingle_sets))
        for shingle_sets in (hashes[:, :185], hashes[:, 15:])
    )
    mismatches = left != right
    assert mismatches.mean() == pytest.approx(0.15, abs=0.005)
    assert mismatches.sum(axis=1).std() == pytest.approx(
        (128 * 0.15 * 0.85) ** 0.5, rel=0.06
    )


@pytest.mark.parametrize("merged", [False, True])
def test_hamming_join_finds_all_pairs_in_multi_block_buckets(spark, merged):
    config = SimilarityConfig(85)
    rng = np.random.default_rng(1)
    signature_matrix = np.tile(rng.integers(0, 256, 128, np.uint8), (80, 1))
    for row in signature_matrix:
        changed_positions = 8 + rng.permutation(120)[: rng.integers(20, 34)]
        row[changed_positions] = rng.integers(0, 256, len(changed_positions))
    signatures_df = create_df(
        spark,
        list(enumerate(map(bytes, signature_matrix))),
        "node long, signature binary",
    )
    buckets_df = near_duplicates.find_shared_buckets(signatures_df, config)
    buckets_df = (
        near_duplicates.merge_overlapping_buckets(buckets_df) if merged else buckets_df
    )
    result_df = near_duplicates.cluster_signatures(
        buckets_df, signatures_df, config, block_rows=8
    )

    pairs = combinations(range(len(signature_matrix)), 2)
    roots = reference_components(
        (a, b)
        for a, b in pairs
        if (signature_matrix[a] != signature_matrix[b]).sum() <= 40
    )
    assert config.radius == 40 and 10 < len(roots) < 70
    assert sorted_tuples(result_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_chains_large_clusters_and_edge_cases_match_brute_force(spark):
    base_text = generate_text(1, 150)
    passage = generate_text(2, 120)
    long_text = generate_text(3, 30_000)
    chain_words = generate_text(4, 400).split(" ")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b c d",
        "A\tb\nc  d",
        "a b c d e",
    ]
    texts += [apply_random_edits(base_text, seed, 1 + seed % 4) for seed in range(60)]
    texts += [f"{passage} {generate_text(100 + seed, 6 + seed)}" for seed in range(25)]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 200, 14)]
    texts += [
        long_text,
        apply_random_edits(long_text, 1, 20),
        *[generate_text(5, 30)] * 40,
    ]
    # One pair exactly at the threshold (17 of 20 shingles shared) and one just below (16 of 19).
    texts += [
        " ".join(generate_text(seed, 30).split()[:n])
        for seed, n in [(6, 21), (6, 24), (7, 20), (7, 23)]
    ]
    rows = list(zip(np.random.default_rng(2).permutation(len(texts)).tolist(), texts))
    result_df = near_duplicates.find_near_duplicates(
        create_df(spark, rows), SimilarityConfig(85), block_rows=8
    )
    assert_rows_equal(result_df, run_sql(statements.NEAR_DUPLICATES_SQL, table(rows)))


def test_keeps_one_row_per_cluster_and_preserves_extra_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (1, text),
        (1, text),
        (2, apply_random_edits(text, 1, 1)),
        (None, text),
        (3, other_text),
        (4, None),
    ]
    schema = "doc_id long, text string, kept string, node string"
    deduplicated_df = near_duplicates.drop_near_duplicates(
        create_df(spark, [(*r, "a", None) for r in rows], schema)
    )
    assert sorted_tuples(deduplicated_df) == [
        (*rows[i], "a", None) for i in (3, 0, 4, 5)
    ]


def test_sample_documents_match_brute_force(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir('sf0.01')}/documents.parquet")
    result_df = queries.near_duplicates(spark, sample_dir("sf0.01"))
    assert_rows_equal(result_df, run_sql(statements.NEAR_DUPLICATES_SQL, documents))
