"""Token counts by finite-state transducers compiled from a tokenizer file.

Two deterministic transducers replace the tokenizer.  The first reads
character classes and marks where each pre-token starts.  Texts are cut into
equal chunks that run side by side from every state at once; a chunk is then a
map from start to end state, and a parallel prefix scan composes these maps.
The second reads a pre-token's bytes; each transition carries the number of
tokens that it adds.  Its states are made when first reached, and dropped when
they grow too many.
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledeworks.llm.annotate import annotate
from ledeworks.llm.merges import Neighbours
from ledeworks.sources.tables import read_table

LETTER, NUMBER, OTHER, SPACE, BLANK, INNER, SHORT, LONG, BREAK = range(9)
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_BLANKS, LAST_OF_SUFFIX, IN_SUFFIX = range(8)


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a pre-token starts, by state and class."""
    to, starts = np.zeros((8, 9), np.uint8), np.zeros((8, 9), bool)
    for state in range(8):
        for kind, run in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS)):
            to[state, kind], starts[state, kind] = run, state not in (run, AFTER_SPACE)
        to[state, SPACE], starts[state, SPACE] = AFTER_SPACE, True  # goes with what follows
        to[state, BLANK], starts[state, BLANK] = FRESH, True
        to[state, INNER], starts[state, INNER] = IN_BLANKS, state != IN_BLANKS
        for kind, suffix in ((SHORT, LAST_OF_SUFFIX), (LONG, IN_SUFFIX)):
            inside = state in (IN_OTHERS, AFTER_SPACE)
            to[state, kind], starts[state, kind] = IN_OTHERS if inside else suffix, not inside
        to[state, BREAK], starts[state, BREAK] = FRESH, True
    to[LAST_OF_SUFFIX], to[IN_SUFFIX] = FRESH, LAST_OF_SUFFIX
    starts[[LAST_OF_SUFFIX, IN_SUFFIX]] = False
    return to.ravel(), starts.ravel()


TO, STARTS = _transitions()


@cache
def _classes() -> np.ndarray:
    """Letter, number, white space (as INNER) or other, for each character."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (INNER, r"\s+")):
        for m in regex.finditer(pattern, every):
            table[ord(m[0][0]) : ord(m[0][-1]) + 1] = kind
    return table


def _kinds(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Classes that also tell what the next one or two characters are.
    ``ends`` are the places of the break after each text."""
    kinds = _classes()[codes]
    kinds[ends] = BREAK
    blank = kinds == INNER
    last = np.flatnonzero(blank[:-1] & ~blank[1:] & (kinds[1:] != BREAK))
    kinds[last] = np.where(codes[last] == ord(" "), SPACE, BLANK)
    for at in np.flatnonzero(codes[:-2] == ord("'")):
        one, two = chr(codes[at + 1]), chr(codes[at + 2])
        if one in "stmd":
            kinds[at] = SHORT
        elif one + two in ("re", "ve", "ll"):
            kinds[at] = LONG
    return kinds


def pre_token_starts(codes: np.ndarray, ends: np.ndarray, width: int = 256) -> np.ndarray:
    """Whether a pre-token starts at each character."""
    kinds = _kinds(codes, ends)
    chunks = -(-len(kinds) // width)
    grid = np.full(chunks * width, BREAK, np.uint8)
    grid[: len(kinds)] = kinds
    grid = np.ascontiguousarray(grid.reshape(chunks, width).T)
    maps = np.repeat(np.arange(8, dtype=np.uint8)[:, None], chunks, 1)
    for column in grid:
        maps = np.take(TO, maps * np.uint8(9) + column)
    step = 1
    while step < chunks:  # after each round a map covers twice as many chunks
        maps[:, step:] = np.take_along_axis(maps[:, step:], maps[:, :-step], 0)
        step *= 2
    state = np.r_[np.uint8(FRESH), maps[FRESH, :-1]]
    out = np.empty(grid.shape, bool)
    for row, column in zip(out, grid):
        place = state * np.uint8(9) + column
        row[:], state = STARTS[place], TO[place]
    return out.T.ravel()[: len(kinds)]


class Counter(dict):
    """Tokens in a pre-token, remembered up to ``limit`` pre-tokens.

    A state of the transducer is a set of threads, one for each place where
    the next token may start: the bytes since then, the token before it, and
    how many tokens there were by then, as a difference from now."""

    def __init__(self, path: str, limit: int = 600_000):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        rules = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or rules.get("type") != "ByteLevel" or rules.get("add_prefix_space") or not rules.get("use_regex", True):
            raise ValueError(f"{path} is no byte-level tokenizer without a normaliser; other rules are not compiled")
        visible = [b for b in range(256) if chr(b).isprintable() and b not in (32, 160, 173)]
        hidden = [b for b in range(256) if b not in visible]
        plain = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        as_bytes = lambda token: bytes(plain[c] for c in token)
        special = {t["content"] for t in spec["added_tokens"]}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        ranks = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.tokens = {as_bytes(t) for t in spec["model"]["vocab"] if t not in special}
        self.heads = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.follow = Neighbours(lambda a, b: ranks.get((a, b)), lambda t: [t[i : i + 1] for i in range(len(t))])
        self.limit = limit
        self.states: dict[tuple, dict] = {}

    def _step(self, state: tuple, byte: int) -> tuple[dict, int]:
        threads, added, token = [], 0, b""
        for since, before, count in state:
            grown = since + bytes([byte])
            if not token and grown in self.tokens and (not before or self.follow[before, grown]):
                token, added = grown, count + 1
            if grown in self.heads:
                threads.append((grown, before, count))
        threads = tuple((s, b, c - added) for s, b, c in threads) + ((b"", token, 0),)
        return self.states.setdefault(threads, {"state": threads}), added

    def __missing__(self, word: str) -> int:
        if len(self.states) > self.limit // 4:
            self.states.clear()
        if len(self) >= self.limit:
            self.clear()
        start = ((b"", b"", 0),)
        state, total = self.states.setdefault(start, {"state": start}), 0
        for byte in word.encode():
            move = state.get(byte)
            if move is None:
                move = state[byte] = self._step(state["state"], byte)
            state, added = move
            total += added
        self[word] = total
        return total


@cache
def counter(path: str) -> Counter:
    """The compiled tokenizer of a path, once in each process."""
    return Counter(path)


def count_texts(texts: list[str], words: Counter) -> list[int]:
    """Tokens of each text; a special token's string counts as one token."""
    parts, owners, totals = [], [], [0] * len(texts)
    for i, text in enumerate(texts):
        pieces = words.special.split(text)
        totals[i] = len(pieces) - 1
        parts += pieces
        owners += [i] * len(pieces)
    if not parts:
        return totals
    codes = np.frombuffer("\0".join([*parts, ""]).encode("utf-32-le"), np.uint32)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.flatnonzero(pre_token_starts(codes, ends))
    cuts = np.searchsorted(starts, ends)
    first = offset = 0
    for part, owner, cut, end in zip(parts, owners, cuts.tolist(), ends.tolist()):
        places = (starts[first : cut + 1] - offset).tolist()
        totals[owner] += sum(map(words.__getitem__, map(part.__getitem__, map(slice, places, places[1:]))))
        first, offset = cut + 1, end + 1
    return totals


def count_tokens(docs: DataFrame, tokenizer: str, text_column: str = "text", into: str = "size") -> DataFrame:
    """``docs`` with a struct column ``into``: n_bytes (UTF-8) and n_tokens.

    ``tokenizer`` is the path, the same on every machine, of a byte-level BPE
    tokenizer in JSON; one with other rules is an error.  Null and empty texts have no bytes and no tokens."""

    def compute(batch: pa.RecordBatch, texts: pa.Array) -> pa.Array:
        values = [t or "" for t in texts.to_pylist()]
        sizes = [len(t.encode()) for t in values]
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(count_texts(values, counter(tokenizer)), pa.int64())], ["n_bytes", "n_tokens"])

    return annotate(docs, text_column, into, "n_bytes long, n_tokens long", compute)


def document_sizes(spark: SparkSession, base: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than
    ``limit`` tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = count_tokens(read_table(spark, base, "documents").select("doc_id", "text"), path)
    return docs.select("doc_id", "size.*", (F.col("size.n_tokens") > limit).alias("over_limit"))
