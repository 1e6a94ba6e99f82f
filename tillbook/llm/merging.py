"""Reference byte-pair encoding (BPE), used by the faster encoders only for short strings."""

from __future__ import annotations

from collections.abc import Callable
from math import inf


def bpe_merge(text: str, get_rank: Callable[[str, str], float]) -> list[str]:
    """Split text into characters, then repeatedly merge the leftmost pair of lowest finite rank."""
    tokens = list(text)
    ranks = list(map(get_rank, tokens, tokens[1:]))
    while ranks and (min_rank := min(ranks)) < inf:
        index = ranks.index(min_rank)
        tokens[index] += tokens.pop(index + 1)
        del ranks[index]
        if index:
            ranks[index - 1] = get_rank(tokens[index - 1], tokens[index])
        if index < len(ranks):
            ranks[index] = get_rank(tokens[index], tokens[index + 1])
    return tokens
