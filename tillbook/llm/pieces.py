"""Backtracking encoder and decoder for SentencePiece BPE models.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is unchanged
when re-encoded from its characters. The encoder therefore never runs BPE merges on a whole text.
It picks the longest token compatible with the previous one, falls back to shorter tokens, and
backtracks when none is compatible. Failed positions are recorded so they are never retried.

The sentencepiece library is used only to load the model and normalise text.
"""

from __future__ import annotations

import re
from functools import cached_property, lru_cache
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from sentencepiece import SentencePieceProcessor

from tillbook.llm.arrays import to_byte_buffer, sizes_to_offsets
from tillbook.llm.merging import bpe_merge
from tillbook.llm.word_memo import WordTokenCache, to_string_list
from tillbook.llm.workers import Columns, sanitize_text, with_computed_columns

SPACE = "▁"

_WORD_CACHE_BYTES = 24 << 20
_PAIR_CACHE_SIZE = 1 << 18
# Sentinel for control pieces during decoding. Neither 0xFF nor 0xFE occurs in valid UTF-8.
_CONTROL_BYTE = 0xFF


def encode(
    documents: DataFrame, model_file: str, with_decoded: bool = False
) -> DataFrame:
    """Add the token ``ids`` of each full ``text`` and, optionally, the ``decoded`` round trip.

    No BOS or EOS ids are added. Null or empty text produces an empty list. All rows and other
    columns are preserved, except that existing columns with the output names are overwritten.
    """
    model = _read_model(model_file)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = _load_model(model).encode(texts)
        return (
            {"ids": ids, "decoded": _load_model(model).decode(ids)}
            if with_decoded
            else {"ids": ids}
        )

    schema = "ids array<int>" + (", decoded string" if with_decoded else "")
    return with_computed_columns(
        documents, sanitize_text(), schema, lambda: encode_batch
    )


def decode(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null lists and null ids decode to empty text."""
    model = _read_model(model_file)
    ids = array_compact(coalesce(col("ids"), array()).cast("array<int>"))

    def decode_batch(id_lists: pa.Array) -> Columns:
        return {"decoded": _load_model(model).decode(id_lists)}

    return with_computed_columns(df, ids, "decoded string", lambda: decode_batch)


class SentencePieceModel:
    """Encoding and decoding lookup tables for one model, built once per worker."""

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self._pieces = processor.id_to_piece(list(ids))
        self._byte_ids = {
            int(self._pieces[i][1:-1], 16): i for i in ids if processor.is_byte(i)
        }
        self._ids = {
            self._pieces[i]: i
            for i in ids
            if not (
                processor.is_byte(i)
                or processor.is_control(i)
                or processor.is_unknown(i)
            )
        }
        self._ranks = {piece: -processor.get_score(i) for piece, i in self._ids.items()}
        self._fits = lru_cache(_PAIR_CACHE_SIZE)(self._merges_to_itself)

        self._matcher = ahocorasick.Automaton()
        self._next_shorter: dict[str, str] = {}
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for piece in self._ids:
            self._matcher.add_word(piece, (len(piece) - 1, piece))
            if len(piece) > 1:
                prefixes = (piece[:size] for size in range(len(piece) - 1, 1, -1))
                self._next_shorter[piece] = next(
                    filter(self._ids.__contains__, prefixes), piece[0]
                )
            for byte_pair in zip(piece.encode(), piece.encode()[1:]):
                can_split[byte_pair] = False
        self._matcher.make_automaton()
        self._memo = WordTokenCache(
            can_split,
            lambda words: list(map(self._encode_word, words)),
            _WORD_CACHE_BYTES,
        )
        self._surfaces = pa.array(map(self._surface, ids), pa.binary())
        self._adds_space = processor.normalize("a") == f"{SPACE}a"

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = [self._library.normalize(text) for text in to_string_list(texts)]
        return self._memo.encode(pa.array(normalised, pa.string()))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().to_numpy()
        data, offsets = to_byte_buffer(self._surfaces.take(ids))
        list_offsets = sizes_to_offsets(id_lists.value_lengths().to_numpy())
        texts = []
        for start, end in zip(list_offsets, list_offsets[1:]):
            while start < end and self._library.is_control(int(ids[start])):
                start += 1
            has_dummy_prefix = (
                self._adds_space
                and start < end
                and self._pieces[ids[start]][0] == SPACE
            )
            texts.append(
                _decode_bytes(
                    data[offsets[start] + has_dummy_prefix : offsets[end]].tobytes()
                )
            )
        return pa.array(texts, pa.string())

    @cached_property
    def is_supported(self) -> bool:
        """Whether the model has byte fallback, preserves spaces and BPE-encodes its vocabulary."""
        if len(self._byte_ids) < 256 or not self._library.normalize("a ").endswith(
            SPACE
        ):
            return False
        words = [piece.replace(SPACE, " ") for piece in self._ids]
        texts = ["".join(words[i : i + 8]) for i in range(0, len(words), 8)]
        expected = self._library.encode(texts, num_threads=1)
        return self.encode(pa.array(texts)).to_pylist() == expected

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for token in self._backtrack(word):
            if token in self._ids:
                ids.append(self._ids[token])
            else:
                ids.extend(self._byte_ids[byte] for byte in token.encode())
        return ids

    def _backtrack(self, word: str) -> list[str]:
        """Tokenize a word. Each out-of-vocabulary character becomes its own token."""
        longest_match = [*word, ""]
        for end_index, (offset, piece) in self._matcher.iter(word):
            longest_match[end_index - offset] = piece
        failed_bitmap = bytearray(len(word) // 8 + 1)
        is_valid_pair = self._fits
        next_shorter = self._next_shorter
        tokens, position, token = [], 0, longest_match[0]
        while token:
            end = position + len(token)
            if not failed_bitmap[end >> 3] >> (end & 7) & 1 and (
                not tokens or is_valid_pair(tokens[-1], token)
            ):
                tokens.append(token)
                position, token = end, longest_match[end]
            elif token in next_shorter:
                token = next_shorter[token]
            else:
                failed_bitmap[position >> 3] |= 1 << (position & 7)
                token = tokens.pop()
                position -= len(token)
        return tokens

    def _merges_to_itself(self, left: str, right: str) -> bool:
        return bpe_merge(left + right, lambda a, b: self._ranks.get(a + b, inf)) == [
            left,
            right,
        ]

    def _surface(self, piece_id: int) -> bytes:
        piece = self._pieces[piece_id]
        if self._library.is_byte(piece_id):
            return bytes([min(int(piece[1:-1], 16), _CONTROL_BYTE - 1)])
        if self._library.is_control(piece_id):
            return bytes([_CONTROL_BYTE])
        if self._library.is_unknown(piece_id):
            return self._library.decode([piece_id]).encode()
        return piece.replace(SPACE, " ").encode()


def _decode_bytes(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD and dropping control sentinels."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        parts = (
            part.decode(errors="surrogateescape")
            for part in data.split(bytes([_CONTROL_BYTE]))
        )
        return re.sub("[\udc80-\udcff]", "\ufffd", "".join(parts))


@lru_cache(maxsize=1)
def _load_model(model: bytes) -> SentencePieceModel:
    return SentencePieceModel(model)


def _read_model(model_file: str) -> bytes:
    model = Path(model_file).read_bytes()
    if not _load_model(model).is_supported:
        raise ValueError(
            f"{model_file} is no merge-type model that keeps all bytes and spaces"
        )
    return model
