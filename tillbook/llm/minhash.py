"""b-bit MinHash (Li and König, 2010) with multi-index hashing (Norouzi et al., 2012)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    to_byte_buffer,
    mix64,
    hash_multipliers,
    shingle_hashes,
    word_hashes,
)

_SHINGLE_BATCH_SIZE = 1024
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and index parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their sets of ``shingle_words``-word shingles
    is at least ``percent`` / 100. A signature stores ``bits`` bits of each of ``length`` MinHash
    values. The Hamming distance between two signatures is the number of values that differ.
    """

    percent: int = 80
    shingle_words: int = 5
    length: int = 128
    bits: int = 8
    chunk_errors: int = 1
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100 and 1 <= self.bits <= 8 and self.length % 8 == 0
        ):
            raise ValueError(
                "percent must be 1 to 100, bits 1 to 8, and length a multiple of 8"
            )
        if self.length // self.n_chunks <= self.chunk_errors:
            raise ValueError(
                "the signature is too short to index at so low a similarity"
            )

    @cached_property
    def radius(self) -> int:
        """The Hamming search radius.

        A pair exactly at the threshold exceeds it with probability at most ``miss_chance``.
        """
        p_diff = (1 - self.percent / 100) * (1 - 0.5**self.bits)
        tail_prob = 0.0
        for distance in range(self.length, 0, -1):
            n_equal = self.length - distance
            tail_prob += (
                math.comb(self.length, distance)
                * p_diff**distance
                * (1 - p_diff) ** n_equal
            )
            if tail_prob > self.miss_chance:
                return distance
        return 0

    @property
    def n_chunks(self) -> int:
        """The number of chunks per signature.

        By the pigeonhole principle, any pair within ``radius`` has at least one chunk with at most
        ``chunk_errors`` mismatches.
        """
        return self.radius // (self.chunk_errors + 1) + 1

    @cached_property
    def probes(self) -> list[tuple[int, ...]]:
        """The positions that must match, for each chunk and combination of allowed mismatches."""
        chunks = np.array_split(np.arange(self.length), self.n_chunks)
        return [
            positions
            for chunk in chunks
            for positions in combinations(
                chunk.tolist(), len(chunk) - self.chunk_errors
            )
        ]

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text after lowercasing A-Z."""
        data, offsets = to_byte_buffer(texts)
        lowercased = data | (data - ord("A") < 26).view(np.uint8) * np.uint8(0x20)
        in_word = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
        words, word_offsets = word_hashes(lowercased, offsets, in_word)
        shingles, bounds = shingle_hashes(words, word_offsets, self.shingle_words)
        return [
            _sorted_unique(shingles[start:end])
            for start, end in pairwise(bounds.tolist())
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one row of ``length`` b-bit MinHash values per shingle set."""
        permutations = hash_multipliers(self.length, seed=2).astype(np.uint32)[:, None]
        min_hashes = np.full((len(shingle_sets), self.length), 0xFFFFFFFF, np.uint32)
        for row, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
                np.minimum(row, (permutations * batch).min(axis=1), out=row)
        return (
            mix64(min_hashes.astype(np.uint64)) >> np.uint64(64 - self.bits)
        ).astype(np.uint8)

    def index_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one key per probe. Any two signatures within ``radius`` share a key."""
        position_salts = np.arange(self.length, dtype=np.uint64)[:, None] << np.uint64(
            8
        )
        hashes = mix64(position_salts + np.ascontiguousarray(signatures.T))
        keys = [hashes[list(probe)].sum(axis=0) for probe in self.probes]
        return np.stack(keys, axis=1).view(np.int64)

    def within_radius(self, signatures: pa.Array, n_queries: int) -> np.ndarray:
        """Return a boolean matrix marking the signature pairs within ``radius``.

        Rows are the first ``n_queries`` signatures, and columns are all signatures.
        """
        matrix = to_byte_buffer(signatures)[0].reshape(-1, self.length)
        return np.stack(
            [
                np.bitwise_count((matrix != query).view(np.uint64)).sum(axis=1)
                <= self.radius
                for query in matrix[:n_queries]
            ]
        )

    def confirmed(self, shingle_sets: pa.Array, n_queries: int) -> np.ndarray:
        """Return a boolean matrix marking pairs whose exact Jaccard similarity meets the threshold.

        Rows are the first ``n_queries`` shingle sets, and columns are all sets.
        """
        data, offsets = to_byte_buffer(shingle_sets)
        sizes = np.diff(offsets) // 8
        intersections = _count_intersections(data.view(np.uint64), sizes, n_queries)
        return 100 * intersections >= self.percent * (
            sizes[:n_queries, None] + sizes - intersections
        )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def _count_intersections(
    shingles: np.ndarray, sizes: np.ndarray, n_queries: int
) -> np.ndarray:
    """Count shingles shared between different sets, using blockwise incidence matrix products."""
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_duplicate = np.concatenate(
        [[False], sorted_shingles[1:] == sorted_shingles[:-1], [False]]
    )
    is_shared = is_duplicate[1:] | is_duplicate[:-1]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    intersections = np.zeros((n_queries, len(sizes)), np.int64)
    n_columns = int(columns.max(initial=-1)) + 1
    for offset in range(0, n_columns, _COLUMN_BATCH_SIZE):
        start, end = np.searchsorted(columns, [offset, offset + _COLUMN_BATCH_SIZE])
        block = np.zeros(
            (len(sizes), min(_COLUMN_BATCH_SIZE, n_columns - offset)), np.float32
        )
        block[set_ids[start:end], columns[start:end] - offset] = 1
        intersections += (block[:n_queries] @ block.T).astype(np.int32)
    return intersections
