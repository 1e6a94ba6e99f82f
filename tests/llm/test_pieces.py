"""Tests for the backtracking encoder and the decoder against the sentencepiece library."""

from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparing import sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_ALPHABET,
    create_df,
    generate_text,
    read_sample_rows,
)
from tillbook.llm import pieces, queries


@pytest.fixture(scope="module")
def file():
    return queries.tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(file):
    return SentencePieceProcessor(model_file=file)


@pytest.fixture(scope="module")
def model(file):
    return pieces.SentencePieceModel(Path(file).read_bytes())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_ALPHABET)).map("".join),
        min_size=1,
    )
)
def test_encode_matches_library_for_arbitrary_text(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_equal_rank_pieces_merge_left_to_right(model, library):
    texts = [
        char * length + suffix
        for char in " -=a"
        for length in range(70)
        for suffix in ("", "the")
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.integers(0, 31_999)
        | st.integers(0, 262)
        | st.sampled_from([1, 172, 198, 28705])
    )
)
def test_decode_matches_library_for_arbitrary_ids(model, library, ids):
    assert model.decode(pa.array([ids], pa.list_(pa.int32())))[
        0
    ].as_py() == library.decode(ids)


def test_encodes_and_decodes_edge_case_rows(spark, file, library):
    texts = [*EDGE_CASE_TEXTS, "one", generate_text(1, 50_000)]
    docs_df = create_df(
        spark,
        [(None, text, "clash") for text in texts],
        "id long, text string, ids string",
    )
    result_df = pieces.decode(pieces.encode(docs_df, file), file)
    expected_ids = library.encode([text or "" for text in texts])
    expected = list(zip(texts, expected_ids, library.decode(expected_ids)))
    assert [(row.text, row.ids, row.decoded) for row in result_df.collect()] == expected
    assert pieces.encode(docs_df.limit(0), file).isEmpty()
    null_ids_df = create_df(spark, [(None,), ([None, 272],)], "ids array<long>")
    assert sorted_tuples(pieces.decode(null_ids_df, file), "decoded") == [
        ("",),
        ("the",),
    ]


def test_sample_documents_match_library(spark, sample_dir, library):
    def compute_digests(ids):
        texts = ",".join(map(str, ids)), library.decode(ids)
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    rows = read_sample_rows(sample_dir("sf0.01"), "documents")
    expected = sorted(
        (row["doc_id"], *compute_digests(library.encode(row["text"]))) for row in rows
    )
    assert (
        sorted_tuples(queries.piece_round_trip(spark, sample_dir("sf0.01"))) == expected
    )
