"""Vectorized NumPy helpers for text byte buffers and for word and shingle hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of ``sizes[i]`` values starting at ``starts[i]``, spaced by ``step``."""
    offsets = sizes_to_offsets(sizes)
    values = np.repeat(starts - step * offsets[:-1], sizes)
    values += np.arange(0, step * offsets[-1], step)
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate deterministic, pseudo-random odd 64-bit multipliers."""
    return mix64(np.arange(count, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(
        1
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of an Arrow string or binary array with no nulls."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offset_buffer, data = texts.buffers()
    offset_type = np.int64 if is_large else np.int32
    offsets = np.frombuffer(offset_buffer, offset_type, texts.offset + len(texts) + 1)
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of ``data`` between ``offsets`` in a zero-copy Arrow binary array."""
    offset_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per run of ``word_mask`` bytes, and per-text offsets into the hashes."""
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(word_mask[:-1], word_mask[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    sizes = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts

    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    hashes = mix64(sizes.astype(np.uint64))
    for byte_offset in range(0, _LONG_WORD_BYTES, 8):
        active = np.flatnonzero(sizes > byte_offset) if byte_offset else slice(None)
        chunk = (
            uint64_view[starts[active] + byte_offset]
            & _LOW_BYTE_MASKS[np.minimum(sizes[active] - byte_offset, 8)]
        )
        hashes[active] = mix64(hashes[active] ^ chunk)
    for i in np.flatnonzero(sizes > _LONG_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + sizes[i]])
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(
    hashed_words: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash per shingle of ``shingle_size`` words, and per-text offsets into the hashes.

    A shorter text yields a single shingle of all its words. A text with no words yields none.
    """
    n_words = np.diff(offsets)
    padded_offsets = sizes_to_offsets(n_words + shingle_size)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = hashed_words
    sums = np.zeros(padded_offsets[-1], np.uint64)
    for position, multiplier in enumerate(hash_multipliers(shingle_size, seed=1)):
        sums += padded[position : position + len(sums)] * multiplier
    n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    return mix64(
        sums[concat_ranges(padded_offsets[:-1], n_shingles)]
    ), sizes_to_offsets(n_shingles)
