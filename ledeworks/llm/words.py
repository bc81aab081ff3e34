"""Fast word splitting and hashing of UTF-8 text inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash

_SPACES = b"\t\n\x0b\x0c\r "


def _table(keep) -> bytes:
    """Byte table that lower-cases A-Z and turns every byte outside ``keep``
    into a space.  Bytes of non-ASCII characters always stay."""
    out = bytearray()
    for b in range(256):
        low = b + 32 if 65 <= b <= 90 else b
        out.append(low if b > 127 or keep(low) else 32)
    return bytes(out)


# Lower-cased words between white space, and runs of letters and digits.
SPACED = _table(lambda b: b not in _SPACES)
ALPHANUMERIC = _table(lambda b: 48 <= b <= 57 or 97 <= b <= 122)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The values of a string column as UTF-8 bytes."""
    return column.cast(pa.large_binary()).to_pylist()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of a common hash)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(33))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` successive words.  A
    shorter text gives its whole word sequence as one shingle; no words give
    none."""
    n = min(size, len(hashes))
    if not n:
        return hashes
    out = np.full(len(hashes) - n + 1, n, np.uint64)
    for k in range(n):
        out = mix(out + hashes[k : len(hashes) - n + 1 + k])
    return distinct(out)


def joined(blobs: Iterable[bytes], kind) -> np.ndarray:
    """One array from packed pieces."""
    return np.frombuffer(b"".join(blobs), kind)
