"""Detect benchmark contamination in documents using sliding windows sized to each item.

Windows slide over the full text of each document, and an exact index finds every item window that
meets the weighted Jaccard similarity threshold on shingles. Case, punctuation and whitespace are
ignored. Shingles that occur in many items are downweighted, so that a benchmark's template is not
mistaken for its content.

Each item is compared in full, and at every offset of a window that covers most of it; items of
similar length share that window size. A short window detects verbatim excerpts: its SimHash
fingerprint is looked up in a multi-index, and candidates are verified with the same similarity
measure. Excerpt windows are also indexed at every offset, so the document scan can use a stride of
several words and still align with every excerpt.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    md5,
    octet_length,
    pmod,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from tillbook.llm.arrays import (
    to_byte_buffer,
    concat_ranges,
    shingle_hashes,
    word_hashes,
)
from tillbook.llm.overlap import (
    OverlapIndex,
    WindowPrefilter,
    coverage_mask,
    window_sums,
)
from tillbook.llm.simhash import HammingIndex, WindowHasher
from tillbook.llm.storage import stored
from tillbook.llm.workers import Columns, sanitize_text, with_computed_columns
from tillbook.support.joins import attach, union_by_name

_LEAKS_TYPE = "array<struct<item_id: long, similarity: double, first_word: long>>"
_LEAK_ARROW_TYPE = pa.struct(
    {"item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int64()}
)
_FULL_WEIGHT = 4
_DOWNWEIGHT_THRESHOLD = 4
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for benchmark leak detection.

    Any window that meets the ``similarity`` threshold against an item, or most of an item, is a
    leak, with no false negatives. A verbatim excerpt of ``excerpt_words`` words is always detected
    unless it is mostly template text. Excerpt candidates are fingerprints within a Hamming distance
    of ``excerpt_radius``.

    Template text is a run of at least half an excerpt that occurs in ``template_items`` or more
    items, unless such runs make up most of the item's weight (e.g. a passage shared by many short
    questions). For both template detection and weighting, items are deduplicated by their words,
    regardless of id.

    Items with fewer than ``min_words`` words, such as "Yes", are too short to indicate a leak and
    are skipped. The benchmark is searched in blocks of about ``block_bytes`` to bound index size.
    """

    shingle_words: int = 2
    similarity: float = 0.6
    excerpt_words: int = 14
    excerpt_radius: int = 3
    min_words: int = 5
    block_bytes: int = 256 << 10
    template_items: int = 16

    @property
    def excerpt_window(self) -> int:
        return select_window_size(self.excerpt_words - self.shingle_words + 1)

    @property
    def run_shingles(self) -> int:
        return (self.excerpt_window + 1) // 2

    @property
    def shared_from(self) -> int:
        """Minimum item count at which a shingle or run affects weighting or template detection."""
        return min(_DOWNWEIGHT_THRESHOLD, self.template_items)


_DEFAULT_CONFIG = LeakSearchConfig()


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    search: LeakSearchConfig = _DEFAULT_CONFIG,
) -> DataFrame:
    """Add ``leaks``: the item_id, similarity and first_word of each item's best match in ``text``.

    ``benchmark_df`` has columns item_id and text. Null and empty texts never match on either side,
    and an empty benchmark produces no leaks. All rows and columns of ``documents_df`` are
    preserved, except that an existing ``leaks`` column is replaced. Documents are scanned once per
    benchmark block, and results are joined back only if there are multiple blocks. Shingle counts
    cover the whole benchmark, so the block size does not affect the results.
    """
    items_df = benchmark_df.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    n_bytes = items_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / search.block_bytes)
    shared = _count_shared_shingles(items_df, search)

    def scan_block(df: DataFrame, block: int) -> DataFrame:
        block_items = items_df.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block
        ).toArrow()
        ids = block_items["item_id"].to_pylist()
        texts = block_items["text"].to_pylist()
        build_finder = partial(_build_leak_finder, ids, texts, search, shared)
        return with_computed_columns(
            df, sanitize_text(), f"leaks {_LEAKS_TYPE}", build_finder
        )

    if n_blocks == 1:
        return scan_block(documents_df, 0)
    text_hash = unhex(md5(sanitize_text())).alias("leaks")
    block_dfs = [
        stored(
            scan_block(documents_df.select("text"), block).select(
                text_hash, explode("leaks")
            ),
            "leaks",
        )
        for block in range(n_blocks)
    ]
    leaks_df = (
        union_by_name(*block_dfs)
        .groupBy("leaks")
        .agg(sort_array(collect_set("col")).alias("all"))
    )
    keyed_df = documents_df.drop("leaks").select(
        struct("*").alias("document"), text_hash
    )
    leaks = coalesce("all", array().cast(_LEAKS_TYPE)).alias("leaks")
    return attach(keyed_df, leaks_df, "leaks").select("document.*", leaks)


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    search: LeakSearchConfig = _DEFAULT_CONFIG,
) -> DataFrame:
    """Drop documents that contain benchmark leaks, leaving the remaining rows unchanged."""
    nested_df = documents_df.select(struct("*").alias("document"), "text")
    return (
        find_leaks(nested_df, benchmark_df, search)
        .filter("size(leaks) = 0")
        .select("document.*")
    )


def window_stride(size: int) -> int:
    """Return the stride, in words, for a window of the given size."""
    return 1 + size // 7


def select_window_size(n_shingles: int) -> int:
    """Return the largest geometrically spaced size whose stride can't skip an ``n_shingles`` span."""
    size = 1
    while (next_size := size + 1 + size // 6) + window_stride(
        next_size
    ) - 1 <= n_shingles:
        size = next_size
    return size


class SharedShingleCounts:
    """The number of items containing each shared shingle or run, across the whole benchmark.

    Every block needs the global counts so that shingle weights are consistent across blocks.
    """

    def __init__(self, hashes: np.ndarray, n_items: np.ndarray) -> None:
        order = np.argsort(hashes)
        self._hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self._n_items = np.append(n_items[order], 0)
        # Reduce the weight by one at four items, and again each time the item count doubles.
        _, doublings = np.frexp(self._n_items // _DOWNWEIGHT_THRESHOLD)
        self._weights = np.maximum(_FULL_WEIGHT - doublings, 1).astype(np.uint8)

    @classmethod
    def among(cls, texts: pa.Array, search: LeakSearchConfig) -> SharedShingleCounts:
        """Compute the counts from a complete in-memory benchmark."""
        items = _hash_items(search, texts)
        unique_indices = pc.index_in(items["wording"].unique(), items["wording"])
        flat_hashes = items["hashes"].take(unique_indices).flatten().to_numpy()
        hashes, n_items = np.unique(flat_hashes.view(np.uint64), return_counts=True)
        is_shared = n_items >= search.shared_from
        return cls(hashes[is_shared], n_items[is_shared])

    def weights(self, shingles: np.ndarray) -> np.ndarray:
        return self._weights[self._entries(shingles)]

    def n_items(self, hashes: np.ndarray) -> np.ndarray:
        return self._n_items[self._entries(hashes)]

    def _entries(self, hashes: np.ndarray) -> np.ndarray:
        indices = self._hashes.searchsorted(hashes)
        return np.where(self._hashes[indices] == hashes, indices, -1)


class ItemIndex:
    """A block of benchmark items indexed by window size; ``shared`` defaults to the block's counts."""

    def __init__(
        self,
        ids: Sequence[int | None],
        texts: Sequence[str],
        search: LeakSearchConfig,
        shared: SharedShingleCounts | None = None,
    ) -> None:
        items = pa.array(texts, pa.string())
        self._ids, self._search = ids, search
        self._shared = shared or SharedShingleCounts.among(items, search)
        self._shingles, offsets = _shingle_texts(items, search)
        self._item_at = np.repeat(np.arange(len(texts)), np.diff(offsets))

        weights = self._shared.weights(self._shingles)
        self._excerpt = search.excerpt_window
        starts_by_size, self._excerpt_starts = self._item_windows(offsets, weights)
        self._sieve = WindowPrefilter(self._shingles, search.similarity)
        self._indexes = {
            size: OverlapIndex(
                self._shingles, weights, np.array(starts), size, search.similarity
            )
            for size, starts in starts_by_size.items()
        }
        batches = self._fingerprints(self._shingles, weights, self._excerpt_starts)
        fingerprints = np.concatenate(
            [np.empty(0, np.uint64), *(batch for _, batch in batches)]
        )
        self._excerpts = HammingIndex(fingerprints, search.excerpt_radius)

    def find(self, texts: pa.Array) -> Columns:
        shingles, offsets = _shingle_texts(texts, self._search)
        best_matches: list[dict[int, tuple[float, int]]] = [
            {} for _ in range(len(texts))
        ]
        for start, item_start, similarity in self._matches(shingles, offsets):
            row = offsets.searchsorted(start, "right") - 1
            item = self._item_at[item_start]
            match = (similarity, int(offsets[row] - start))
            best_matches[row][item] = max(match, best_matches[row].get(item, match))
        return {
            "leaks": pa.array(
                map(self._describe, best_matches), pa.list_(_LEAK_ARROW_TYPE)
            )
        }

    def _matches(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (document window start, item window start, similarity) for each match."""
        weights = self._shared.weights(shingles)
        for size, starts in self._sieve.windows(
            shingles, weights, offsets, self._indexes
        ):
            yield from self._indexes[size].search(shingles, weights, starts)
        if not len(self._excerpt_starts):
            return
        stride = window_stride(self._excerpt)
        n_windows = np.maximum((np.diff(offsets) - self._excerpt) // stride + 1, 0)
        window_starts = concat_ranges(offsets[:-1], n_windows, stride)
        for starts, fingerprints in self._fingerprints(
            shingles, weights, window_starts
        ):
            for window, entry in self._excerpts.search(fingerprints):
                start = starts[window]
                item_start = self._excerpt_starts[entry]
                similarity = self._similarity(
                    shingles[start : start + self._excerpt], item_start
                )
                if similarity >= self._search.similarity:
                    yield start, item_start, similarity

    def _describe(
        self, matches: dict[int, tuple[float, int]]
    ) -> list[tuple[int | None, float, int]]:
        leaks = {
            (self._ids[item], similarity, -neg_offset)
            for item, (similarity, neg_offset) in matches.items()
        }
        return sorted(leaks, key=lambda leak: (leak[0] is not None, leak))

    def _item_windows(
        self, offsets: np.ndarray, weights: np.ndarray
    ) -> tuple[dict[int, list[int]], np.ndarray]:
        """Return the sorted start offsets of item windows (keyed by size) and of excerpts."""
        overlap = self._search.shingle_words - 1
        excerpt_size = self._excerpt
        is_template = self._template(offsets, weights)
        starts_by_size = defaultdict(list)
        excerpt_starts = []
        for start, end in pairwise(offsets.tolist()):
            if end > start and end - start + overlap >= self._search.min_words:
                size = select_window_size(end - start)
                for window_size in {size, end - start}:
                    starts_by_size[window_size] += range(start, end - window_size + 1)
                if size > excerpt_size:
                    local_starts = np.arange(end - start - excerpt_size + 1)
                    is_content = (
                        2
                        * window_sums(
                            is_template[start:end], local_starts, excerpt_size
                        )
                        < excerpt_size
                    )
                    excerpt_starts += (start + local_starts[is_content]).tolist()
        return starts_by_size, np.array(excerpt_starts, np.int64)

    def _template(self, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the item shingles that belong to template text."""
        size = self._search.run_shingles
        runs, run_offsets = shingle_hashes(self._shingles, offsets, size)
        starts = concat_ranges(offsets[:-1], np.diff(run_offsets))
        is_complete = starts + size <= offsets[self._item_at[starts] + 1]
        is_common = self._shared.n_items(runs) >= self._search.template_items
        in_run = coverage_mask(starts[is_complete & is_common], size, len(weights))
        excess_weight = np.bincount(self._item_at, np.where(in_run, 1, -1) * weights)
        return in_run & (excess_weight[self._item_at] <= 0)

    def _fingerprints(
        self, shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and fingerprints of the given excerpt windows in batches."""
        size = self._excerpt
        for offset in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch_slice = slice(offset, offset + _SHINGLE_BATCH_SIZE + size)
            hasher = WindowHasher(
                shingles[batch_slice], weights[batch_slice], size * _FULL_WEIGHT
            )
            batch_starts = starts[
                slice(*starts.searchsorted([offset, offset + _SHINGLE_BATCH_SIZE]))
            ]
            yield batch_starts, hasher.fingerprints(batch_starts - offset, size)

    def _similarity(self, window: np.ndarray, item_start: int) -> float:
        """Compute the weighted Jaccard similarity of a document window and an item window."""
        window_counts = Counter(window.tolist())
        item_counts = Counter(
            self._shingles[item_start : item_start + len(window)].tolist()
        )
        if dict(window_counts) == dict(item_counts):
            return 1.0
        intersection_weight, union_weight = (
            int(self._shared.weights(np.fromiter(counts.elements(), np.uint64)).sum())
            for counts in (window_counts & item_counts, window_counts | item_counts)
        )
        return intersection_weight / union_weight


def _shingle_texts(
    texts: pa.Array, search: LeakSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    # Also split words on the whitespace and punctuation in U+0080 to U+00BF and U+2000 to U+203F.
    latin = np.flatnonzero(data == 0xC2)
    general = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    in_word[np.concatenate([latin, latin + 1, general, general + 1, general + 2])] = (
        False
    )
    return shingle_hashes(*word_hashes(data, offsets, in_word), search.shingle_words)


def _hash_items(search: LeakSearchConfig, texts: pa.Array) -> Columns:
    """Compute each item's content digest (``wording``) and distinct shingle and run ``hashes``."""
    shingles, offsets = _shingle_texts(texts, search)
    runs, run_offsets = shingle_hashes(shingles, offsets, search.run_shingles)
    digests, hashes = [], []
    for (start, end), (run_start, run_end) in zip(
        pairwise(offsets), pairwise(run_offsets)
    ):
        digests.append(xxhash.xxh3_128_digest(shingles[start:end].tobytes()))
        hashes.append(
            np.union1d(shingles[start:end], runs[run_start:run_end]).view(np.int64)
        )
    return {
        "wording": pa.array(digests, pa.binary()),
        "hashes": pa.array(hashes, pa.list_(pa.int64())),
    }


def _count_shared_shingles(
    items_df: DataFrame, search: LeakSearchConfig
) -> SharedShingleCounts:
    schema = "wording binary, hashes array<long>"
    counts = (
        with_computed_columns(
            items_df, col("text"), schema, lambda: partial(_hash_items, search)
        )
        .dropDuplicates(["wording"])
        .select(explode("hashes").alias("hash"))
        .groupBy("hash")
        .count()
        .filter(col("count") >= search.shared_from)
        .toArrow()
    )
    return SharedShingleCounts(
        counts["hash"].to_numpy().view(np.uint64), counts["count"].to_numpy()
    )


def _build_leak_finder(
    ids: Sequence[int | None],
    texts: Sequence[str],
    search: LeakSearchConfig,
    shared: SharedShingleCounts,
) -> Callable[[pa.Array], Columns]:
    return ItemIndex(ids, texts, search, shared).find
