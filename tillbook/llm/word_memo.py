"""Tokenize each distinct word once by splitting text at safe boundaries and caching token ids."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import to_binary_array, to_byte_buffer

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORD_BATCH_SIZE = 4096


class WordTokenCache:
    """Per-worker cache of token ids by word, cleared when it exceeds ``max_bytes``.

    ``split_table[a, b]`` is true if text can be split between adjacent bytes ``a`` and ``b`` and
    each side encoded independently. ``encode_words`` returns the token ids of the resulting words.
    """

    def __init__(
        self,
        split_table: np.ndarray,
        encode_words: Callable[[list[str]], list[list[int]]],
        max_bytes: int = 64 << 20,
    ) -> None:
        self._cuts = split_table.ravel()
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each non-null text."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, bounds).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(bounds.searchsorted(offsets)), ids.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Hash the few requested words and probe with the many cached ones, so that the hash
        # table fits in the CPU cache.
        request_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            request_indices.is_valid()
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))

        new_words = words.take(miss_indices)
        batch_starts = range(0, len(miss_indices), _WORD_BATCH_SIZE)
        batches = (
            new_words[start : start + _WORD_BATCH_SIZE] for start in batch_starts
        )
        new_ids = [
            pa.array(self._encode_words(to_string_list(batch)), _TOKEN_IDS_TYPE)
            for batch in batches
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def to_string_list(texts: pa.Array) -> list[str]:
    return texts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
