"""Sliding-window SimHash fingerprints (Charikar, 2002) and exact Hamming distance search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillbook.llm.arrays import sizes_to_offsets, concat_ranges

_N_BLOCKS, _BLOCK_BITS = 4, 16
_CANDIDATE_BATCH_SIZE = 1 << 18


class WindowHasher:
    """Computes the fingerprint of any window from prefix sums of weighted shingle bits."""

    def __init__(
        self, shingles: np.ndarray, weights: np.ndarray, max_window_weight: int
    ) -> None:
        # Pack the 64 per-bit sums into lanes of wider integers. Carries between lanes cancel when
        # two prefix sums are subtracted, provided each of the window's own sums fits in a lane.
        self._lane = np.min_scalar_type(max_window_weight)
        bits = (
            np.unpackbits(shingles.view(np.uint8))
            .reshape(-1, 64)
            .astype(self._lane, copy=False)
        )
        votes = bits.view(np.uint64) * weights.astype(np.uint64)[:, None]
        self._votes = np.zeros((len(votes) + 1, votes.shape[1]), np.uint64)
        np.cumsum(votes, axis=0, out=self._votes[1:])
        self._weights = sizes_to_offsets(weights)

    def fingerprints(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return each window's fingerprint, setting each bit by strict weighted majority vote."""
        votes = self._votes.take(starts + size, axis=0)
        votes -= self._votes.take(starts, axis=0)
        threshold = (self._weights[starts + size] - self._weights[starts] >> 1).astype(
            self._lane
        )
        return np.packbits(votes.view(self._lane) > threshold[:, None]).view(np.uint64)


class HammingIndex:
    """Index for finding all 64-bit fingerprints within Hamming distance ``radius`` of a query.

    By the pigeonhole principle, a matching pair differs by at most ``radius // 4`` bits in at least
    one of its four 16-bit blocks. Each block has a lookup table that indexes a fingerprint under
    every value within that distance of its block value.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(1 << _BLOCK_BITS, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _N_BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            variants = (block[:, None] ^ flip_masks).ravel()
            entries = (np.argsort(variants, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            offsets = sizes_to_offsets(
                np.bincount(variants, minlength=len(values))
            ).astype(np.int32)
            self._tables.append((np.diff(offsets) > 0, offsets, entries))

    def search(self, fingerprints: np.ndarray) -> list[tuple[int, int]]:
        """Return the sorted, distinct (query position, index position) pairs within the radius."""
        return sorted({pair for batch in self._matches(fingerprints) for pair in batch})

    def _matches(self, queries: np.ndarray) -> Iterator[Iterator[tuple[int, int]]]:
        for block, (has_entries, offsets, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(has_entries.take(block))
            values = block[hits].astype(np.int64)
            starts = offsets[values]
            sizes = offsets[values + 1] - starts
            batch_size = max(1, _CANDIDATE_BATCH_SIZE // int(sizes.max(initial=1)))
            for batch_start in range(0, len(hits), batch_size):
                batch = slice(batch_start, batch_start + batch_size)
                query_idx = np.repeat(hits[batch], sizes[batch])
                candidate_idx = entries[concat_ranges(starts[batch], sizes[batch])]
                distances = np.bitwise_count(
                    queries[query_idx] ^ self._fingerprints.take(candidate_idx)
                )
                matches = np.flatnonzero(distances <= self._radius)
                yield zip(query_idx[matches].tolist(), candidate_idx[matches].tolist())


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS).T
