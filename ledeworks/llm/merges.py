"""Byte-pair merges seen as a finite-state rule.

A sequence of tokens is what the merges give for its text exactly if each two
successive tokens are what the merges give for these two alone.  So the
encoding of a text ends, at every position, in one token only, which follows
from the tokens before it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence


def merge(symbols: Sequence, rank: Callable) -> list:
    """Join neighbours, the lowest rank first and then the leftmost, until no
    two have a rank."""
    parts = list(symbols)
    while len(parts) > 1:
        ranks = [rank(a, b) for a, b in zip(parts, parts[1:])]
        found = [r for r in ranks if r is not None]
        if not found:
            break
        i = ranks.index(min(found))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


class Neighbours(dict):
    """Whether two tokens may follow each other, remembered up to a limit."""

    def __init__(self, rank: Callable, split: Callable, limit: int = 500_000):
        super().__init__()
        self.rank, self.split, self.limit = rank, split, limit

    def __missing__(self, pair: tuple) -> bool:
        a, b = pair
        value = merge([*self.split(a), *self.split(b)], self.rank) == [a, b]
        if len(self) >= self.limit:
            self.clear()
        self[pair] = value
        return value
