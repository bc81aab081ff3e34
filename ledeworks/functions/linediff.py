"""The smallest line changes between two texts.

A longest common subsequence of lines is found with bit vectors: one bit per
line of the new text, one step per line of the old one.  Large pairs are halved
first, so memory stays bounded whatever the length of the texts.
"""

from __future__ import annotations

import numpy as np


def _steps(a: list[int], b: list[int]):
    """For each prefix of ``a``, a bit vector over ``b``: bit j is 0 where the
    longest common subsequence grows by taking in b[j]."""
    places: dict[int, int] = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    full = (1 << len(b)) - 1
    row = full
    for x in a:
        hit = row & places.get(x, 0)
        row = (row + hit | row - hit) & full
        yield row


def _lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and each prefix of
    ``b``, the empty one first."""
    row = 0
    for row in _steps(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(b)]
    return np.r_[0, np.cumsum(bits == 0)]


def common_places(a: list[int], b: list[int], most_bits: int = 1 << 28) -> list[tuple[int, int]]:
    """Places (i, j) of a longest common subsequence, in order.  At most about
    ``most_bits`` bits are kept at once."""
    head, most = 0, min(len(a), len(b))
    while head < most and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < most - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    left, right = a[head : len(a) - tail], b[head : len(b) - tail]
    inner: list[tuple[int, int]] = []
    if left and right and len(left) > 1 and len(left) * len(right) > most_bits:
        half = len(left) // 2
        cut = int(np.argmax(_lengths(left[:half], right) + _lengths(left[half:][::-1], right[::-1])[::-1]))
        inner = common_places(left[:half], right[:cut], most_bits)
        inner += [(i + half, j + cut) for i, j in common_places(left[half:], right[cut:], most_bits)]
    elif left and right:
        rows = [(1 << len(right)) - 1, *_steps(left, right)]
        i, j = len(left), len(right)
        while i and j:
            if rows[i] >> (j - 1) & 1:
                j -= 1
            elif rows[i - 1] >> (j - 1) & 1:
                i, j = i - 1, j - 1
                inner.append((i, j))
            else:
                i -= 1
        inner.reverse()
    shifted = [(i + head, j + head) for i, j in inner]
    return [(k, k) for k in range(head)] + shifted + [(len(a) - k, len(b) - k) for k in range(tail, 0, -1)]


def line_changes(old: str, new: str) -> list[dict]:
    """Changes from top to bottom: line (old lines before the place), removed
    and added lines.  Their total number is the smallest possible."""
    if old == new:
        return []
    before, after = old.split("\n"), new.split("\n")
    numbers = {line: k for k, line in enumerate(set(before) & set(after))}
    a, b = ([i for i, line in enumerate(lines) if line in numbers] for lines in (before, after))
    kept = common_places([numbers[before[i]] for i in a], [numbers[after[j]] for j in b])
    changes, i, j = [], 0, 0
    for at, to in [*((a[x], b[y]) for x, y in kept), (len(before), len(after))]:
        if at > i or to > j:
            changes.append({"line": i, "removed": before[i:at], "added": after[j:to]})
        i, j = at + 1, to + 1
    return changes
