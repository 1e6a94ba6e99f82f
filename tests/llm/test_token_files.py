"""Tests for Huffman coding and token files, using the tokenizers library as a reference."""

from __future__ import annotations

import zlib
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_ALPHABET,
    create_df,
    generate_text,
    read_sample_rows,
)
from tillbook.llm import queries, token_files
from tillbook.llm.huffman import HuffmanCode, code_lengths


def reference_token_ids(texts, tokenizer_name=queries.WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 200), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_length_limit(counts, max_length):
    candidates = product(range(1, max_length + 1), repeat=len(counts))
    feasible = [
        candidate
        for candidate in candidates
        if sum(2.0**-length for length in candidate) <= 1
    ]
    lengths = code_lengths(np.array(counts), max_length).tolist()
    assert tuple(lengths) in feasible
    assert np.dot(lengths, counts) == np.dot(feasible, counts).min()


def test_codes_are_canonical():
    code = HuffmanCode(np.array([2, 1, 3, 3], np.uint8))
    stream, checkpoints = code.encode(np.array([0, 1, 2, 3]), block_tokens=2)
    assert stream == bytes([0b10_0_110_11, 0b1_0000000])
    assert checkpoints.tolist() == [0, 3, 9]


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(st.integers(0, 39), min_size=1),
    st.integers(1, 9),
    st.sampled_from([6, 13, 24]),
)
def test_blocks_decode_independently(ids, block_size, max_length):
    code = HuffmanCode(code_lengths(2 ** np.arange(40), max_length))
    stream, checkpoints = code.encode(np.array(ids), block_size)
    assert code.decode(stream, checkpoints[:-1], block_size, len(ids)).tolist() == ids
    last_block = ids[(len(checkpoints) - 2) * block_size :]
    assert (
        code.decode(stream, checkpoints[-2:-1], block_size, len(last_block)).tolist()
        == last_block
    )


def test_code_lengths_rejects_infeasible_length_limit():
    with pytest.raises(ValueError, match="5 ids"):
        code_lengths(np.ones(5, np.int64), 2)


@pytest.mark.parametrize(
    ("name", "by_words"),
    [(queries.WORD_TOKENIZER, True), (queries.BYTE_TOKENIZER, False)],
)
def test_edge_case_documents_round_trip_in_order_across_shards(
    spark, tmp_path, name, by_words
):
    rng = np.random.default_rng(1)
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000)]
    texts += ["".join(rng.choice(EDGE_CASE_ALPHABET, 40)) for _ in range(300)]
    rows = [(None, "no id"), (-4, "twice"), (-4, "twice"), *enumerate(texts)]
    documents = create_df(
        spark, [(*row, 0) for row in rows[::-1]], "doc_id long, text string, ids int"
    )
    tokenized = token_files.tokenize(
        documents, queries.tokenizer_file(name), 2, by_words=by_words
    )
    token_files.write_tokens(
        tokenized, str(tmp_path), block_tokens=7, shard_tokens=20_000
    )
    assert len(list(tmp_path.glob("*.tokens"))) > 1

    expected_ids = reference_token_ids((text for _, text in rows), name)
    offsets = accumulate(map(len, expected_ids), initial=0)
    assert sorted_tuples(token_files.read_documents(spark, str(tmp_path))) == [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), offset, ids in zip(rows, offsets, expected_ids)
    ]
    all_ids = np.concatenate(expected_ids).astype("<u4")
    for start, end in [(10, 11), (33, len(all_ids) - 5), (5, 5)]:
        chunks = sorted_tuples(token_files.read_range(spark, str(tmp_path), start, end))
        assert b"".join(ids for _, ids in chunks) == all_ids[start:end].tobytes()


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, b"\x05\x00" * 9)]])
def test_round_trip_handles_empty_input_null_ids_and_single_distinct_id(
    spark, tmp_path, rows
):
    token_files.write_tokens(
        create_df(spark, rows, "doc_id long, ids binary"), str(tmp_path)
    )
    expected = [(1, b"\x05\x00\x00\x00" * (len(ids or b"") // 2)) for _, ids in rows]
    assert (
        sorted_tuples(token_files.read_documents(spark, str(tmp_path)), "doc_id", "ids")
        == expected
    )


def test_sample_documents_match_reference_tokenizer(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir("sf0.001"), "documents"),
        key=lambda row: row["doc_id"],
    )
    expected_ids = reference_token_ids(row["text"] for row in rows)
    assert sorted_tuples(queries.huffman_token_files(spark, sample_dir("sf0.001"))) == [
        (row["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, offset, ids in zip(
            rows, accumulate(map(len, expected_ids), initial=0), expected_ids
        )
    ]
