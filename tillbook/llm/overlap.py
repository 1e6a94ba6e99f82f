"""Exact weighted Jaccard similarity search over sliding windows of shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from tillbook.llm.arrays import sizes_to_offsets, concat_ranges

_SLOT_BITS = 20
_SHARE_STEPS = 1 << 10
_POSITION_BATCH_SIZE = 1 << 18


class WindowPrefilter:
    """Prunes windows that cannot reach ``similarity`` with any window of the reference shingles.

    The fraction of a window's weight found in the reference is an upper bound on its similarity.
    """

    def __init__(self, shingles: np.ndarray, similarity: float) -> None:
        self._least_share = int(similarity * _SHARE_STEPS)
        self._is_known = np.zeros(1 << _SLOT_BITS, bool)
        self._is_known[_slots(shingles)] = True

    def windows(
        self,
        shingles: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        sizes: Iterable[int],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each size with its sorted candidate window starts. No window spans two texts."""
        known_cumsum = sizes_to_offsets(weights * self._is_known.take(_slots(shingles)))
        margin = (
            known_cumsum * _SHARE_STEPS - sizes_to_offsets(weights) * self._least_share
        )
        for size in sizes:
            starts = np.flatnonzero(margin[size:] >= margin[:-size])
            yield size, starts[
                starts + size <= offsets[offsets.searchsorted(starts, "right")]
            ]


class OverlapIndex:
    """Finds all indexed windows of ``size`` shingles with at least ``similarity`` to a query.

    Similarity is the weight of the multiset intersection divided by the weight of the union.
    Windows are compared using an inverted index from each shingle to its positions.
    """

    def __init__(
        self,
        shingles: np.ndarray,
        weights: np.ndarray,
        starts: np.ndarray,
        size: int,
        similarity: float,
    ) -> None:
        self._starts = starts
        self._size = size
        self._similarity = similarity
        self._totals = window_sums(weights, starts, size)
        positions = np.flatnonzero(coverage_mask(starts, size, len(shingles)))
        self._places = positions[np.argsort(shingles[positions], kind="stable")]
        self._shingles, self._weights = shingles[self._places], weights[self._places]

    def search(
        self, shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query start, indexed start, similarity) per match. ``starts`` must be sorted."""
        if not len(starts):
            return
        strides = np.append(np.minimum(np.diff(starts), self._size), self._size)
        positions = concat_ranges(starts, strides)
        offsets = sizes_to_offsets(strides)[:-1]
        queries = shingles[positions]
        is_known = (
            self._shingles.take(self._shingles.searchsorted(queries), mode="clip")
            == queries
        )
        totals = window_sums(weights[positions], offsets, self._size)
        max_overlap = window_sums(weights[positions] * is_known, offsets, self._size)
        is_candidate = (
            max_overlap / (totals + np.maximum(self._totals.min() - max_overlap, 0))
            >= self._similarity
        )
        starts = starts[is_candidate]
        totals = totals[is_candidate]
        batch_size = max(1, _POSITION_BATCH_SIZE // len(self._places))
        for batch_start in range(0, len(starts), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            intersections = self._common(
                shingles[starts[batch, None] + np.arange(self._size)]
            )
            similarities = intersections / (
                totals[batch, None] + self._totals - intersections
            )
            rows, cols = np.nonzero(similarities >= self._similarity)
            matches = starts[batch][rows], self._starts[cols], similarities[rows, cols]
            yield from zip(*(column.tolist() for column in matches))

    def _common(self, windows: np.ndarray) -> np.ndarray:
        """Compute the intersection weight of each row of ``windows`` with each indexed window."""
        sorted_shingles = np.sort(windows).ravel()
        is_first = np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
        is_first[:: self._size] = True
        run_starts = np.flatnonzero(is_first)
        shingles = sorted_shingles[run_starts]
        counts = np.diff(run_starts, append=len(sorted_shingles))
        posting_starts = self._shingles.searchsorted(shingles)
        n_postings = self._shingles.searchsorted(shingles, "right") - posting_starts
        postings = concat_ranges(posting_starts, n_postings)
        positions = self._places[postings]
        weights = self._weights[postings]
        # A position contributes to every window that contains it, except those where earlier
        # occurrences of the same shingle already match all its occurrences in the query.
        prev_postings = postings - np.repeat(counts, n_postings)
        exceeds_count = prev_postings >= np.repeat(posting_starts, n_postings)
        prev_positions = np.where(
            exceeds_count, self._places.take(prev_postings, mode="clip"), -1
        )
        width = len(self._starts) + 1
        row_offsets = np.repeat(run_starts // self._size * width, n_postings)
        n_cells = len(windows) * width
        added, removed = (
            np.bincount(
                row_offsets + self._starts.searchsorted(bound, "right"),
                weights,
                n_cells,
            )
            for bound in (np.maximum(positions - self._size, prev_positions), positions)
        )
        return np.cumsum(added - removed).reshape(-1, width)[:, :-1]


def window_sums(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Sum the ``size`` consecutive values beginning at each start position."""
    prefix_sums = sizes_to_offsets(values)
    return prefix_sums[starts + size] - prefix_sums[starts]


def coverage_mask(starts: np.ndarray, size: int, n_positions: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by at least one window."""
    n_starts, n_ends = (
        np.bincount(bound, minlength=n_positions + 1)
        for bound in (starts, starts + size)
    )
    return np.cumsum(n_starts - n_ends)[:-1] > 0


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
