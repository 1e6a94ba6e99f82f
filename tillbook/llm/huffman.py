"""Canonical, length-limited Huffman codes for token ids."""

from __future__ import annotations

import numpy as np

from tillbook.llm.arrays import sizes_to_offsets

# A code of this length fits in four bytes, regardless of its bit offset in the first byte.
MAX_CODE_LENGTH = 24


def code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_length`` bits by package-merge; unused ids get 0."""
    lengths = np.zeros(len(counts), np.uint8)
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_length:
        raise ValueError(f"can't code {len(used_ids)} ids in up to {max_length} bits")
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    packages = counts[:0]
    levels = []
    for _ in range(max_length):
        merged = np.concatenate([leaves, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(leaves))
        packages = merged[order][: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    n_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, ordered by length and then by token id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        pad_bits = self._width - lengths[ids].astype(np.int64)
        self._at_top = np.zeros(len(lengths), np.uint64)
        padded_codes = sizes_to_offsets(1 << pad_bits)[:-1].astype(np.uint64)
        self._at_top[ids] = padded_codes << np.uint64(64 - self._width)
        # Decoding table indexed by the next ``_width`` bits; bits after the code have no effect.
        self._id_table = np.repeat(
            ids.astype(np.min_scalar_type(len(lengths))), 1 << pad_bits
        )

    def encode(self, ids: np.ndarray, block_tokens: int) -> tuple[bytes, np.ndarray]:
        """Return the bitstream for ``ids`` and the bit offsets of each block and the stream end."""
        if not len(ids):
            return b"", np.zeros(1, np.int64)
        bit_offsets = sizes_to_offsets(self.lengths.take(ids))
        starts = bit_offsets[:-1].view(np.uint64)
        # Align each code in a 64-bit span that begins at the 32-bit word holding its first bit.
        aligned_codes = self._at_top.take(ids) >> (starts & np.uint64(31))
        word_index = starts >> np.uint64(5)
        last_in_word = np.append(
            np.flatnonzero(word_index[1:] != word_index[:-1]), len(ids) - 1
        )
        spans = np.diff(np.cumsum(aligned_codes)[last_in_word], prepend=np.uint64(0))
        words = np.zeros(len(spans) + 1, np.uint32)
        words[:-1] = spans >> np.uint64(32)
        words[1:] |= spans.astype(np.uint32)
        checkpoints = np.append(bit_offsets[:-1:block_tokens], bit_offsets[-1])
        return words.astype(">u4").tobytes()[: (bit_offsets[-1] + 7) // 8], checkpoints

    def decode(
        self, stream: bytes, checkpoints: np.ndarray, block_tokens: int, n_tokens: int
    ) -> np.ndarray:
        """Decode ``n_tokens`` ids from the blocks at ``checkpoints``, vectorized across blocks."""
        n_steps = min(block_tokens, n_tokens)
        padded = stream + bytes(n_steps * MAX_CODE_LENGTH // 8 + 4)
        word_at_byte = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        bit_offsets = checkpoints.astype(np.int64)
        ids = np.empty((n_steps, len(bit_offsets)), self._id_table.dtype)
        for step_ids in ids:
            lookahead = word_at_byte.take(bit_offsets >> 3) << (bit_offsets & 7).astype(
                np.uint32
            )
            self._id_table.take(
                lookahead >> np.uint32(32 - self._width), out=step_ids, mode="clip"
            )
            bit_offsets += self.lengths.take(step_ids)
        return ids.T.ravel()[:n_tokens].astype("<u4")
