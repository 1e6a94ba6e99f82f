"""A byte-level BPE tokenizer as a deterministic finite-state transducer over code points.

Each state buffers the input whose tokenization is still ambiguous, and each transition emits the
number of tokens its character finalizes. The transducer is the product of three state machines:
added-token matching, pre-tokenization into pieces, and BPE merging within a piece. There are too
many states to enumerate, so transitions are compiled lazily and cached.
"""

from __future__ import annotations

import json
from functools import cache, lru_cache
from itertools import accumulate
from math import inf

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.merging import bpe_merge

# Sentinel that ends a text and resets to the start state. Valid text never contains a surrogate.
END_OF_TEXT = "\ud800"

# (possible prefix of an added token, characters that need lookahead before they can be split,
# character class of the current piece, suffix of that piece whose tokens may still change)
State = tuple[str, str, str, str]
START_STATE: State = ("", "", "", "")

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_LETTER = "a"
_DIGIT = "1"
_OTHER = "!"
_SPACE = " "
_SYMBOL_BITS = 21


class Transducer:
    """Transducer for a ``tokenizers`` definition. States have integer ids; ``START_STATE`` is 0."""

    def __init__(self, definition: str, max_transitions: int = 1 << 20) -> None:
        config = json.loads(definition)
        check_supported(config)
        merges = config["model"]["merges"]
        pairs = (
            tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in merges
        )
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._growing = _proper_prefixes(left + right for left, right in self._ranks)
        self._added = {token["content"] for token in config["added_tokens"]}
        self._maybe_added = _proper_prefixes(self._added)
        self._boundaries = lru_cache(1 << 16)(self._token_boundaries)
        self._max_transitions = max_transitions
        self._reset()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and emitted token count for each (state, code point) pair."""
        keys = states << _SYMBOL_BITS | symbols
        transitions = self._table.get(keys)
        missing = np.flatnonzero(transitions < 0)
        if len(missing):
            new_keys, inverse = np.unique(keys[missing], return_inverse=True)
            compiled = np.array([self._compile(key) for key in new_keys.tolist()])
            self._table.add(new_keys, compiled)
            transitions[missing] = compiled[inverse]
        return transitions & 0xFFFFFFFF, transitions >> 32

    def make_room(self, state_id: int) -> int:
        """Clear the transition cache if it exceeds its limit, and return the state's current id."""
        state = self._states[state_id]
        if len(self._table) > self._max_transitions:
            self._reset()
        return self._number(state)

    def _reset(self) -> None:
        self._states, self._numbers, self._table = (
            [START_STATE],
            {START_STATE: 0},
            _VectorizedIntMap(),
        )

    def _number(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _compile(self, key: int) -> int:
        state_id, symbol = divmod(key, 1 << _SYMBOL_BITS)
        added_prefix, lookahead, kind, suffix = self._states[state_id]
        emitted = 0

        added_prefix += chr(symbol)
        while added_prefix and added_prefix not in self._maybe_added:
            if added_prefix in self._added:
                lookahead = lookahead + END_OF_TEXT
                added_prefix = ""
                emitted = 1
            else:
                lookahead = lookahead + added_prefix[0]
                added_prefix = added_prefix[1:]

        while lookahead and (decision := _decide_split(kind, lookahead)):
            continues_piece, n_consumed, kind = decision
            if not continues_piece:
                emitted += len(self._boundaries(suffix))
                suffix = ""
            suffix += _to_byte_alphabet(lookahead[:n_consumed])
            lookahead = lookahead[n_consumed:]

        final_ends = self._final_boundaries(suffix)
        next_state = (
            added_prefix,
            lookahead,
            kind,
            suffix[final_ends[-1] :] if final_ends else suffix,
        )
        return emitted + len(final_ends) << 32 | self._number(next_state)

    def _final_boundaries(self, piece: str) -> tuple[int, ...]:
        """Return the token end offsets that no continuation of ``piece`` can change.

        A token extending past the end of ``piece`` must start at a suffix that is a proper prefix
        of some token, and the text before it is encoded independently. Boundaries shared by all
        such encodings are final.
        """
        final_ends = self._boundaries(piece)
        for start in range(len(piece)):
            if final_ends and piece[start:] in self._growing:
                prefix_ends = self._boundaries(piece[:start])
                n_common = 0
                for end, prefix_end in zip(final_ends, prefix_ends):
                    if end != prefix_end:
                        break
                    n_common += 1
                final_ends = final_ends[:n_common]
        return final_ends

    def _token_boundaries(self, piece: str) -> tuple[int, ...]:
        return tuple(accumulate(map(len, bpe_merge(piece, self._rank))))

    def _rank(self, *pair: str) -> float:
        return self._ranks.get(pair, inf)


def check_supported(config: dict) -> None:
    """Raise ValueError unless the tokenizer is plain byte-level BPE with standard pre-tokenization."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"]
    added = config["added_tokens"]
    contents = {token["content"] for token in added}
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or config["normalizer"]
        or not (
            pre_tokenizer
            and pre_tokenizer["type"] == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
        )
        or pre_tokenizer["add_prefix_space"]
        or any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip")
        )
        or any(
            content != other and content in other
            for content in contents
            for other in contents
        )
    ):
        raise ValueError(
            "only byte-level BPE tokenizers with the standard split can be compiled"
        )


def _proper_prefixes(words) -> set[str]:
    return {word[:size] for word in words for size in range(1, len(word))}


@lru_cache(1 << 16)
def _decide_split(kind: str, ahead: str) -> tuple[bool, int, str] | None:
    """Return whether the lookahead continues the current piece, how many characters to consume,
    and the resulting piece's character class. Return None if more lookahead is needed.
    """
    first_char = ahead[0]
    first_kind = _classify_character(ahead[0])
    if first_kind == _SPACE:
        if len(ahead) < 2:
            return None
        next_kind = _classify_character(ahead[1])
        if next_kind in (_SPACE, END_OF_TEXT):
            return kind == _SPACE, 1, _SPACE
        # The last whitespace character in a run joins the next word if it is a plain space.
        # Otherwise it forms its own piece.
        return False, 1, next_kind if first_char == " " else ""
    if first_kind == kind:
        return True, 1, kind
    for contraction in _CONTRACTIONS:
        if ahead.startswith(contraction):
            return False, len(contraction), ""
        if contraction.startswith(ahead):
            return None
    return False, 1, "" if first_kind == END_OF_TEXT else first_kind


@cache
def _classify_character(character: str) -> str:
    """Classify using the library's pre-tokenizer, whose Unicode tables may differ from Python's."""
    if character == END_OF_TEXT:
        return END_OF_TEXT
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    kinds = (
        kind for kind in (_LETTER, _DIGIT, _OTHER) if len(split(kind + character)) == 1
    )
    return next(kinds, _SPACE)


@cache
def _to_byte_alphabet(text: str) -> str:
    """Map the text's UTF-8 bytes to the characters that represent them in the vocabulary."""
    if text == END_OF_TEXT:
        return ""
    return ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(text)[0][
        0
    ]


class _VectorizedIntMap:
    """A hash map of non-negative integers with vectorized lookups and inserts."""

    def __init__(self, bits: int = 16) -> None:
        self._bits, self._size = bits, 0
        self._entries = np.full((1 << bits, 2), -1)

    def __len__(self) -> int:
        return self._size

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        return self._entries.take(self._slots(keys), axis=0)[:, 1]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be unique and not already present."""
        self._size += len(keys)
        entries = np.stack([keys, values], axis=1)
        if 2 * self._size > len(self._entries):
            entries = np.concatenate([entries, self._entries[self._entries[:, 0] >= 0]])
            self._bits = (2 * self._size).bit_length()
            self._entries = np.full((1 << self._bits, 2), -1)
        while len(entries):
            slots, first_idx = np.unique(self._slots(entries[:, 0]), return_index=True)
            self._entries[slots] = entries[first_idx]
            entries = np.delete(entries, first_idx, axis=0)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's existing slot or insertion slot by linear probing."""
        slot_mask = len(self._entries) - 1
        slots = keys * 0x2545F4914F6CDD1D >> (64 - self._bits) & slot_mask
        slot_keys = self._entries.take(slots, axis=0)[:, 0]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(probing):
            slots[probing] = next_slots = slots[probing] + 1 & slot_mask
            slot_keys = self._entries.take(next_slots, axis=0)[:, 0]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys >= 0)]
        return slots
