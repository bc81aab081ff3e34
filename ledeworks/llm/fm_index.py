"""A full-text index over integer sequences: the Burrows-Wheeler transform
with wavelet ranks and sampled positions, all as numpy arrays."""

from __future__ import annotations

import numpy as np


class Ranks:
    """How often a symbol occurs before a position, by a wavelet matrix: one
    bit vector and its running sum per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in range(largest.bit_length() - 1, -1, -1):
            bits = (symbols >> bit) & 1
            ones = np.zeros(len(bits) + 1, np.int32)
            np.cumsum(bits, out=ones[1:])
            self.levels.append((bit, ones, len(bits) - int(ones[-1])))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def __call__(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            position = np.where(one, zeros + ones[position], position - ones[position])
        return position - start


class FMIndex:
    """Index of a text of symbols from 1 to ``largest`` in which 0 ends each
    segment.

    Each end sorts as a symbol of its own, so suffixes never compare past
    their segment."""

    def __init__(self, text: np.ndarray, largest: int, every: int = 8):
        order = self._suffixes(text)
        self.last = text[order - 1]
        self.ranks = Ranks(self.last, largest)
        self.before = np.r_[0, np.cumsum(np.bincount(text, minlength=largest + 1))]
        sampled = (order % every == 0) | (self.last == 0)  # a segment's start needs no step past its end
        self.sample = np.where(sampled, order, -1)

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """Suffix order by prefix doubling."""
        ends = np.cumsum(text == 0)
        rank = np.where(text == 0, ends, text.astype(np.int64) + ends[-1])
        step = 1
        while True:
            key = rank * (int(rank.max()) + 2)
            key[: len(key) - step] += rank[step:] + 1
            order = np.argsort(key, kind="stable")
            new = np.r_[0, np.cumsum(np.diff(key[order]) != 0)]
            rank = np.empty_like(new)
            rank[order] = new
            if new[-1] == len(text) - 1:
                return order
            step *= 2

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search of all phrases at once (rows, padded at the end):
        the range of suffixes that start with each."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for k in range(phrases.shape[1] - 1, -1, -1):
            live = np.flatnonzero((k < lengths) & (low < high))
            symbol = phrases[live, k]
            low[live] = self.before[symbol] + self.ranks(symbol, low[live])
            high[live] = self.before[symbol] + self.ranks(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back to a sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        left = np.flatnonzero(self.sample[rows] < 0)
        while len(left):
            symbol = self.last[rows[left]]
            rows[left] = self.before[symbol] + self.ranks(symbol, rows[left])
            steps[left] += 1
            left = left[self.sample[rows[left]] < 0]
        return self.sample[rows] + steps
