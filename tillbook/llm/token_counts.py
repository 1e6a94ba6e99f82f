"""Exact token counts without tokenizing, using a counting transducer vectorized over text chunks.

Each chunk defines a transition map from entry state to exit state and emitted token count. These
maps compose associatively, so a text's count is a prefix scan over its chunks' maps. The chunks of
one long text can therefore be processed in parallel, just like those of many short texts.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length

from tillbook.llm.arrays import sizes_to_offsets
from tillbook.llm.transducer import END_OF_TEXT, Transducer, check_supported
from tillbook.llm.word_memo import to_string_list
from tillbook.llm.workers import Columns, sanitize_text, with_computed_columns

# Prime, so that chunk boundaries cycle through every phase of a periodic text.
CHUNK_CHARS = 127

_CHUNK_BATCH_SIZE = 20_000


def count_tokens(
    documents: DataFrame, tokenizer_file: str, limit: int = 512
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (``n_tokens > limit``) for each ``text``.

    No tokens are added or truncated, and a special token in the text counts as one token. Null or
    empty text has zero tokens. All rows and other columns are preserved, except that existing
    columns with these names are overwritten.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    check_supported(json.loads(definition))

    def count_batch(texts: pa.Array) -> Columns:
        return {
            "n_tokens": pa.array(
                count_tokens_per_text(
                    _load_transducer(definition), to_string_list(texts)
                )
            )
        }

    sized_df = documents.withColumn(
        "n_bytes", octet_length(sanitize_text()).cast("long")
    )
    counts_df = with_computed_columns(
        sized_df, sanitize_text(), "n_tokens long", lambda: count_batch
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def aggregate_token_counts(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``count_tokens`` output into document, byte and token totals by ``keys``."""
    return counts_df.groupBy(*keys).agg(
        count("*").alias("n_documents"),
        count_if("over_limit").alias("n_over_limit"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("n_tokens").alias("n_tokens"),
    )


def count_tokens_per_text(
    transducer: Transducer,
    texts: list[str],
    chunk_size: int = CHUNK_CHARS,
    batch_size: int = _CHUNK_BATCH_SIZE,
) -> np.ndarray:
    """Return the token count of each text, processing it in chunks of ``chunk_size`` characters."""
    chunk_offsets = sizes_to_offsets([len(text) // chunk_size + 1 for text in texts])
    symbols = np.full(chunk_offsets[-1] * chunk_size, ord(END_OF_TEXT), np.uint32)
    for text, start in zip(texts, (chunk_offsets * chunk_size).tolist()):
        symbols[start : start + len(text)] = np.frombuffer(
            text.encode("utf-32-le"), "<u4"
        )
    chunks = symbols.reshape(-1, chunk_size)

    token_offsets = np.zeros(len(chunks) + 1, np.int64)
    state = 0
    for start in range(0, len(chunks), batch_size):
        transitions = _build_chunk_transitions(
            transducer, chunks[start : start + batch_size], transducer.make_room(state)
        )
        totals, state = _prefix_scan(*transitions)
        token_offsets[start + 1 : start + 1 + batch_size] = (
            token_offsets[start] + totals
        )
    return np.diff(token_offsets[chunk_offsets])


@lru_cache(maxsize=1)
def _load_transducer(definition: str) -> Transducer:
    return Transducer(definition)


def _build_chunk_transitions(
    transducer: Transducer, chunks: np.ndarray, initial_state: int
) -> np.ndarray:
    """Return the transitions (chunk, entry state, exit state, token count) as four parallel arrays.

    A chunk only needs transitions for the states that can enter it. Each chunk is first run from
    the start state, then from each exit state of the previous chunk until no new states appear.
    """
    columns = np.ascontiguousarray(chunks.T)
    chunk_ids = np.arange(len(chunks))
    states = np.zeros((len(columns) + 1, len(chunks)), np.int32)
    counts = np.zeros_like(states)
    states[0, 0] = initial_state
    for step, symbols in enumerate(columns):
        states[step + 1], emitted = transducer.step(
            states[step].astype(np.int64), symbols
        )
        counts[step + 1] = counts[step] + emitted

    transitions = frontier = np.stack([chunk_ids, states[0], states[-1], counts[-1]])
    while True:
        missing_keys = np.setdiff1d(
            _row_key(frontier[0] + 1, frontier[2]),
            _row_key(transitions[0], transitions[1]),
        )
        chunk_ids, entry_states = np.divmod(
            missing_keys[missing_keys < _row_key(len(chunks), 0)], 1 << 32
        )
        if not len(chunk_ids):
            return transitions
        frontier = np.stack(
            [
                chunk_ids,
                entry_states,
                *_rerun_until_converged(
                    transducer, columns, states, counts, chunk_ids, entry_states
                ),
            ]
        )
        transitions = np.concatenate([transitions, frontier], axis=1)


def _rerun_until_converged(
    transducer: Transducer,
    columns: np.ndarray,
    baseline_states: np.ndarray,
    baseline_counts: np.ndarray,
    chunk_ids: np.ndarray,
    entry_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Rerun chunks from new entry states, stopping each once it converges with its baseline run."""
    states = entry_states.copy()
    counts = np.zeros_like(entry_states)
    active = np.arange(len(chunk_ids))
    for step, symbols in enumerate(columns, 1):
        states[active], emitted = transducer.step(
            states[active], symbols[chunk_ids[active]]
        )
        counts[active] += emitted
        has_converged = states[active] == baseline_states[step, chunk_ids[active]]
        converged = active[has_converged]
        active = active[~has_converged]
        states[converged] = baseline_states[-1, chunk_ids[converged]]
        counts[converged] += (
            baseline_counts[-1, chunk_ids[converged]]
            - baseline_counts[step, chunk_ids[converged]]
        )
        if not len(active):
            break
    return states, counts


def _prefix_scan(
    chunk_ids: np.ndarray,
    entry_states: np.ndarray,
    exit_states: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, int]:
    """Return the cumulative token count at the end of each chunk, and the final state.

    Uses pointer jumping to finish in O(log n) steps. Each step composes every transition with its
    successor, doubling both the chunks it spans and the number of resolved prefixes.
    """
    keys = _row_key(chunk_ids, entry_states)
    n_chunks = chunk_ids.max() + 1
    sentinel = len(chunk_ids)
    order = np.argsort(keys)
    successors = np.append(order, sentinel)[
        np.searchsorted(keys[order], _row_key(chunk_ids + 1, exit_states))
    ]
    jump = np.append(successors, sentinel)
    jump_counts = np.append(counts, 0)
    rows = np.zeros(1, np.int64)
    token_offsets = np.zeros(1, np.int64)
    while len(rows) < n_chunks:
        rows, token_offsets = np.append(rows, jump[rows]), np.append(
            token_offsets, token_offsets + jump_counts[rows]
        )
        jump, jump_counts = jump[jump], jump_counts + jump_counts[jump]
    rows = rows[:n_chunks]
    return token_offsets[:n_chunks] + counts[rows], int(exit_states[rows[-1]])


def _row_key(chunk_ids: np.ndarray | int, states: np.ndarray | int) -> np.ndarray:
    return chunk_ids << 32 | states
