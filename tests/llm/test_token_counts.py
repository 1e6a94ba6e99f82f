"""Tests for the token-counting transducer against the tokenizers library."""

from __future__ import annotations

from pathlib import Path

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
from tillbook.llm import queries
from tillbook.llm.token_counts import (
    count_tokens_per_text,
    count_tokens,
    aggregate_token_counts,
)
from tillbook.llm.transducer import Transducer


@pytest.fixture(scope="module")
def file():
    return queries.tokenizer_file(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(file):
    return Tokenizer.from_file(file)


@pytest.fixture(scope="module")
def forgetful_machine(file):
    return Transducer(Path(file).read_text(encoding="utf-8"), max_transitions=200)


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_ALPHABET)).map("".join),
        max_size=5,
    ),
    width=st.integers(1, 9),
    at_once=st.integers(1, 20),
)
def test_counts_are_independent_of_chunk_boundaries(
    forgetful_machine, library, texts, width, at_once
):
    counts = count_tokens_per_text(forgetful_machine, texts, width, at_once)
    assert counts.tolist() == [len(library.encode(text)) for text in texts]


def test_concatenated_token_counts_match_library(forgetful_machine, library):
    texts = [
        library.decode(list(range(start_id, 50_000, 997)))
        for start_id in range(0, 997, 9)
    ]
    texts += [text.replace(" ", "") for text in texts]
    expected = [len(library.encode(text)) for text in texts]
    assert count_tokens_per_text(forgetful_machine, texts).tolist() == expected


def test_edge_case_rows_preserve_input_columns(spark, file, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        generate_text(1, 50_000),
        " the" * 512,
        " the" * 513,
    ]
    docs_df = create_df(
        spark,
        [(None, text, "clash") for text in texts],
        "id long, text string, n_tokens string",
    )
    counts_df = count_tokens(docs_df, file)
    expected_counts = [len(library.encode(text or "")) for text in texts]
    assert [
        (row.text, row.n_bytes, row.n_tokens, row.over_limit)
        for row in counts_df.collect()
    ] == [
        (text, len((text or "").encode()), n_tokens, n_tokens > 512)
        for text, n_tokens in zip(texts, expected_counts)
    ]
    assert sorted_tuples(aggregate_token_counts(counts_df, "id"), "n_tokens") == [
        (sum(expected_counts),)
    ]
    assert count_tokens(docs_df.limit(0), file).isEmpty()


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            create_df(spark, []), queries.tokenizer_file(queries.WORD_TOKENIZER)
        )


def test_sample_documents_match_library(spark, sample_dir, library):
    rows = read_sample_rows(sample_dir("sf0.001"), "documents")
    expected = sorted((row["doc_id"], len(library.encode(row["text"]))) for row in rows)
    counts_df = queries.token_counts(spark, sample_dir("sf0.001"))
    assert sorted_tuples(counts_df, "doc_id", "n_tokens") == expected
