"""Tests for benchmark contamination detection, using synthetic items and documents."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    generate_text,
    read_sample_rows,
)
from tillbook.llm import queries
from tillbook.llm.decontamination import (
    ItemIndex,
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from tillbook.llm.overlap import OverlapIndex
from tillbook.llm.simhash import HammingIndex, WindowHasher

ITEMS_SCHEMA = "item_id long, text string"


def find_leaked_item_ids(items, texts, **config_kwargs):
    matches = ItemIndex(
        range(len(items)), items, LeakSearchConfig(**config_kwargs)
    ).find(pa.array(texts))
    return [
        [leak["item_id"] for leak in leaks] for leaks in matches["leaks"].to_pylist()
    ]


@pytest.mark.parametrize("size", [1, 20, 300])
def test_sliding_fingerprints_match_per_window_simhash(size):
    rng = np.random.default_rng(0)
    shingles = rng.integers(0, 2**64, 2000, np.uint64)
    weights = rng.integers(1, 5, 2000)
    signs = np.unpackbits(shingles.view(np.uint8)).reshape(-1, 64) * 2.0 - 1
    starts = np.arange(0, 2000 - size, 7)
    expected_bits = [
        weights[start : start + size] @ signs[start : start + size] > 0
        for start in starts
    ]
    actual = WindowHasher(shingles, weights, 4 * size).fingerprints(starts, size)
    assert actual.tolist() == np.packbits(expected_bits).view(np.uint64).tolist()


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_index_matches_brute_force(radius):
    bits = (
        np.random.default_rng(0).random((600, 64)) < np.linspace(0, 0.2, 600)[:, None]
    )
    fingerprints = np.packbits(bits).view(np.uint64)
    indexed = fingerprints[::2].copy()
    probes = fingerprints[1::2].copy()
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert HammingIndex(indexed, radius).search(probes) == list(
        map(tuple, expected.tolist())
    )


@pytest.mark.parametrize(("size", "n_kinds"), [(1, 9), (4, 6), (12, 9), (31, 14)])
def test_overlap_index_matches_brute_force_weighted_jaccard(size, n_kinds):
    rng = np.random.default_rng(size)
    hashes = rng.integers(0, 2**64, n_kinds, np.uint64)
    weights = rng.integers(1, 5, n_kinds)
    indexed = rng.integers(1, n_kinds, 120)
    probes = rng.integers(0, n_kinds, 120)
    starts = np.flatnonzero(rng.random(121 - size) < 0.7)
    expected = []
    for probe_start in starts:
        for indexed_start in starts:
            a, b = Counter(probes[probe_start : probe_start + size]), Counter(
                indexed[indexed_start : indexed_start + size]
            )
            intersection, union = (
                weights[list(multiset.elements())].sum() for multiset in (a & b, a | b)
            )
            if intersection / union >= 0.6:
                expected.append((probe_start, indexed_start, intersection / union))
    index = OverlapIndex(hashes[indexed], weights[indexed], starts, size, 0.6)
    assert list(index.search(hashes[probes], weights[probes], starts)) == expected != []


@pytest.mark.parametrize(
    ("length", "changed"), [(16, [8]), (20, [10]), (20, [6, 13]), (30, [10, 20])]
)
def test_detects_all_short_items_with_few_word_edits(length, changed):
    items = [generate_text(seed, length) for seed in range(200)]
    texts = []
    for n, item in enumerate(items):
        # The corrupted copies are synthetic test data.
        words = [
            "changed" if i in changed else word for i, word in enumerate(item.split())
        ]
        texts.append(
            " ".join(
                [generate_text(1000 + n, n % 13), *words, generate_text(2000 + n, 9)]
            )
        )
    assert find_leaked_item_ids(items, texts) == [[n] for n in range(200)]


def test_window_search_detects_copies_at_any_length_and_offset():
    items = [generate_text(length, length) for length in (*range(5, 70), 400)]
    for offset in range(12):
        texts = [
            f"{generate_text(1000, offset)} {item} {generate_text(1001, offset % 3)}"
            for item in items
        ]
        assert find_leaked_item_ids(items, texts, excerpt_words=999) == [
            [n] for n in range(len(items))
        ]


def test_detects_reformatted_edited_and_partial_copies():
    items = [generate_text(seed, 50) for seed in range(100)]
    expected = [[item_id] for item_id in range(100)]
    assert (
        find_leaked_item_ids(
            items, [f"“{item.upper().replace(' ', ' | ')}”" for item in items]
        )
        == expected
    )
    excerpts = [" ".join(item.split()[n % 30 :][:14]) for n, item in enumerate(items)]
    assert find_leaked_item_ids(items, excerpts) == expected
    assert (
        find_leaked_item_ids(
            items,
            [apply_random_edits(item, seed, 2) for seed, item in enumerate(items)],
        )
        == expected
    )
    single_edit_texts = [
        apply_random_edits(item, seed, 1) for seed, item in enumerate(items)
    ]
    assert (
        sum(map(len, find_leaked_item_ids(items, single_edit_texts, excerpt_words=999)))
        >= 95
    )


def test_ignores_templates_shuffled_words_and_trivial_items():
    template = generate_text(999, 20)
    items = ["Yes", *(f"{template} {generate_text(seed, 25)}" for seed in range(20))]
    halves = [
        " ".join(generate_text(0, 25).split()[part])
        for part in (slice(12), slice(12, 24))
    ]
    texts = [
        f"Yes {template} {generate_text(500, 40)}",
        " ".join(sorted(items[1].split())),
        *halves,
    ]
    assert find_leaked_item_ids(items, texts) == [[]] * 4


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_handles_edge_case_rows_with_single_or_multiple_blocks(spark, block_bytes):
    config = LeakSearchConfig(block_bytes=block_bytes)
    first_item = generate_text(1, 30)
    second_item = generate_text(2, 18)
    benchmark_df = create_df(
        spark,
        [(1, first_item), (1, first_item), (None, second_item), (3, None), (4, "")],
        ITEMS_SCHEMA,
    )
    contaminated_rows = [
        (-1, f"{generate_text(3, 400_000)} {first_item} {second_item}", "x"),
        *[(None, first_item, "x")] * 2,
    ]
    clean_rows = [(doc_id, text, "x") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    docs_df = create_df(
        spark, contaminated_rows + clean_rows, "doc_id long, text string, leaks string"
    )

    leaks_df = find_leaks(docs_df, benchmark_df, config).selectExpr(
        "doc_id", "inline(leaks)"
    )
    assert sorted_tuples(leaks_df, "doc_id", "item_id", "similarity") == [
        (None, 1, 1.0),
        (None, 1, 1.0),
        (-1, None, 1.0),
        (-1, 1, 1.0),
    ]
    assert sorted_tuples(drop_contaminated(docs_df, benchmark_df, config)) == clean_rows


def test_templated_benchmark_leaks_are_independent_of_block_size(spark):
    template = generate_text(999, 20)
    suffix = generate_text(998, 3)
    items = [f"{template} {generate_text(n, 25)} {suffix * (n < 4)}" for n in range(20)]
    # The last text has shingles that are down-weighted only because of items in other blocks.
    cross_block_text = " ".join(
        [*items[9].split()[:30], suffix, *items[9].split()[33:]]
    )
    texts = [
        f"{template} {generate_text(500, 40)}",
        items[3],
        apply_random_edits(items[7], 1, 3),
        cross_block_text,
    ]
    benchmark_df = create_df(spark, list(enumerate(items)), ITEMS_SCHEMA)
    docs_df = create_df(spark, list(enumerate(texts)))
    single_block_rows, multi_block_rows = (
        find_leaks(docs_df, benchmark_df, LeakSearchConfig(block_bytes=size))
        .orderBy("doc_id")
        .collect()
        for size in (1 << 20, 800)
    )
    assert [[leak.item_id for leak in row.leaks] for row in single_block_rows] == [
        [],
        [3],
        [7],
        [9],
    ]
    assert multi_block_rows == single_block_rows


@pytest.mark.parametrize("n_ids", [4, 40])
def test_duplicate_items_report_same_leaks_for_each_id(spark, n_ids):
    item = generate_text(1, 59)
    copies = [(item.upper() if n % 2 else item) + "!" * n for n in range(n_ids)]
    texts = [
        " ".join([generate_text(2, 20), *item.split()[10:40], generate_text(3, 20)]),
        apply_random_edits(item, 1, 3),
    ]
    assert find_leaked_item_ids(copies, texts) == [list(range(n_ids))] * 2

    docs_df = create_df(spark, list(enumerate(texts)))
    single_id_leaks, multi_id_leaks = (
        sorted_tuples(
            find_leaks(docs_df, benchmark_df).selectExpr("inline(leaks)", "doc_id")
        )
        for benchmark_df in (
            create_df(spark, list(enumerate(copies[:n])), ITEMS_SCHEMA)
            for n in (1, n_ids)
        )
    )
    assert multi_id_leaks == [
        (n, *leak[1:]) for n in range(n_ids) for leak in single_id_leaks
    ]


@pytest.mark.parametrize(
    ("n_questions", "passage_words"), [(4, 40), (15, 40), (50, 120)]
)
def test_detects_excerpt_of_passage_shared_by_questions(n_questions, passage_words):
    passage = generate_text(999, passage_words)
    items = [f"{passage} {generate_text(seed, 19)}" for seed in range(n_questions)]
    texts = [
        " ".join([generate_text(500, n), *passage.split()[n : n + 14]])
        for n in range(20)
    ]
    assert find_leaked_item_ids(items, texts) == [list(range(n_questions))] * 20


def test_detects_excerpt_with_only_common_shingles():
    rng = np.random.default_rng(0)
    words = generate_text(1, 12).split()
    items = [" ".join(rng.choice(words, 59)) for _ in range(100)]
    texts = [" ".join(item.split()[20:34]) for item in items]
    assert all(
        n in leaked_ids
        for n, leaked_ids in enumerate(find_leaked_item_ids(items, texts))
    )


def test_empty_tables(spark):
    docs_df = create_df(spark, [(1, "text")])
    benchmark_df = create_df(spark, [(1, generate_text(1, 9))], ITEMS_SCHEMA)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
    assert find_leaks(docs_df.limit(0), benchmark_df).isEmpty()


def test_sample_leaks_are_consistent_with_ngram_overlap(spark, sample_dir):
    def extract_ngrams(text, size):
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        return set(zip(*(words[i:] for i in range(size))))

    def find_overlapping_doc_ids(size):
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(item["text"], size)
                for item in read_sample_rows(data_dir, "benchmark")
            )
        )
        return {
            (row["doc_id"],)
            for row in documents
            if extract_ngrams(row["text"], size) & benchmark_ngrams
        }

    data_dir = sample_dir("sf0.01")
    documents = read_sample_rows(data_dir, "documents")
    contaminated_ids = set(
        sorted_tuples(
            queries.benchmark_leaks(spark, data_dir).filter("contaminated"), "doc_id"
        )
    )
    assert (
        set()
        < find_overlapping_doc_ids(14)
        <= contaminated_ids
        <= find_overlapping_doc_ids(8)
    )
