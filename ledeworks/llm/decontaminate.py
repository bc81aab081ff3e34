"""Benchmark decontamination: find benchmark passages in training texts.

Each shard of training texts (an Arrow batch of a task) gets an FM-index over
its words.  Windows of benchmark words are looked up by backward search, their
occurrences located, and the words that they cover merged into spans to
remove.  Words that no benchmark has, and runs too short for any window, can't
be part of an occurrence and are left out of the index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledeworks.llm.annotate import SPANS, annotate, free_name
from ledeworks.llm.fm_index import FMIndex
from ledeworks.llm.words import ALPHANUMERIC, utf8
from ledeworks.session import shared_dir
from ledeworks.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FIELDS = f"n_words long, n_hit long, items array<string>, spans {SPANS}"
SPAN = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class Phrases:
    """The distinct word windows of some benchmark items."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        owners: dict[tuple[bytes, ...], set[str]] = {}
        for name, text in items:
            words = (text or "").encode().translate(ALPHANUMERIC).split()
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[i : i + window]), set()).update([name] if name is not None else [])
        self.owners = list(map(sorted, owners.values()))
        self.ids = {w: i for i, w in enumerate(sorted(set(chain.from_iterable(owners))), 1)}
        self.lengths = np.fromiter(map(len, owners), np.int64, len(owners))
        self.words = np.zeros((len(owners), window), np.int64)
        for row, words in zip(self.words, owners):
            row[: len(words)] = [self.ids[w] for w in words]

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and position of every occurrence in a text of word
        ids, where 0 is any other word."""
        edges = np.flatnonzero(np.diff(np.r_[0, text != 0, 0]))
        runs = edges.reshape(-1, 2)
        runs = runs[runs[:, 1] - runs[:, 0] >= self.lengths.min(initial=1 << 30)]
        if not len(runs):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        sizes = runs[:, 1] - runs[:, 0] + 1
        places = np.arange(sizes.sum()) + np.repeat(runs[:, 0] - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
        packed = text[np.minimum(places, len(text) - 1)]
        packed[np.cumsum(sizes) - 1] = 0
        index = FMIndex(packed, len(self.ids))
        low, high = index.search(self.words, self.lengths)
        counts = high - low
        rows = np.arange(counts.sum()) + np.repeat(low - np.r_[0, np.cumsum(counts)[:-1]], counts)
        return np.repeat(np.arange(len(counts)), counts), places[index.locate(rows)]


def _scan(phrases: Phrases, into: str):
    def compute(batch: pa.RecordBatch, texts: pa.Array) -> pa.Array:
        values = utf8(texts)
        split = [(t or b"").translate(ALPHANUMERIC).split() for t in values]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        ends = np.cumsum(counts + 1)  # a 0 after each text
        ids = np.fromiter(map(phrases.ids.get, chain.from_iterable(chain(w, (b"",)) for w in split), repeat(0)), np.int64, int(counts.sum()) + len(split))
        phrase, start = phrases.occurrences(ids)
        marks = np.zeros(len(ids) + 1, np.int64)
        np.add.at(marks, start, 1)
        np.add.at(marks, start + phrases.lengths[phrase], -1)
        marks = np.cumsum(marks) > 0
        items: dict[int, set[str]] = {}
        found = np.unique(np.searchsorted(ends, start, "right") * len(phrases.owners) + phrase) if len(phrase) else []
        for pair in found:
            items.setdefault(int(pair) // len(phrases.owners), set()).update(phrases.owners[int(pair) % len(phrases.owners)])
        before = dict(enumerate(batch.column(batch.num_columns - 1).to_pylist())) if into in batch.schema.names else {}
        rows = []
        for i, n in enumerate(counts.tolist()):
            old = before.get(i) or {"items": [], "spans": [], "n_hit": 0}
            if i not in items:
                rows.append({**old, "n_words": n})
                continue
            hit = marks[ends[i] - n - 1 : ends[i] - 1]
            spans, n_hit, last = [], 0, False
            for covered, word in zip(hit, WORD.finditer(values[i].decode())):
                covered = covered or any(s["start"] <= word.start() < s["end"] for s in old["spans"])
                if covered and last:
                    spans[-1]["end"] = word.end()
                elif covered:
                    spans.append({"start": word.start(), "end": word.end()})
                n_hit, last = n_hit + bool(covered), covered
            rows.append({"n_words": n, "n_hit": n_hit, "items": sorted(items[i].union(old["items"])), "spans": spans})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", SPAN)]))

    return compute


def phrase_blocks(benchmark: DataFrame, item_column: str, item_text: str, window: int, block_chars: int) -> Iterator[Phrases]:
    """The benchmark's windows, in blocks of about ``block_chars`` characters."""
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text).alias("text"))
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k)
        yield Phrases([tuple(r) for r in part.collect()], window)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
    item_text: str = "text", window: int = 10, into: str = "leaks", block_chars: int = 4 << 20,
) -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, n_hit (words inside an
    occurrence of ``window`` successive benchmark words), items (ids, as
    sorted strings, of the benchmark items found) and spans (code points to
    remove).

    Words are lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII
    characters.  An item of fewer words is one window; an item without words
    is never found.  Null texts have no words.  An item without an id counts
    for n_hit, not for items.  The benchmark is sent to the tasks in blocks of
    about ``block_chars`` characters, one scan for each, so it may have any
    size."""
    docs = docs.drop(into)
    for phrases in phrase_blocks(benchmark, item_column, item_text, window, block_chars):
        docs = annotate(docs, text_column, into, FIELDS, _scan(phrases, into))
    return docs


def _remove(phrases: Phrases):
    """Cut passages out of texts until none is left: a cut brings words
    together that may be a passage again.  ``cuts`` counts the rounds; a text
    of nothing but passages becomes null."""
    scan = _scan(phrases, "leaks")

    def compute(batch: pa.RecordBatch, texts: pa.Array) -> pa.Array:
        values, cuts = texts.to_pylist(), [0] * len(texts)
        left = range(len(values))
        while left:
            some = pa.array([values[i] for i in left], pa.string())
            again = []
            for i, found in zip(left, scan(pa.record_batch([some], ["text"]), some).to_pylist()):
                if not found["n_hit"]:
                    continue
                cuts[i] += 1
                if found["n_hit"] == found["n_words"]:
                    values[i] = None
                    continue
                edges = [0, *(e for s in found["spans"] for e in (s["start"], s["end"])), len(values[i])]
                values[i] = " ".join(values[i][a:b] for a, b in zip(edges[::2], edges[1::2]))
                again.append(i)
            left = again
        return pa.StructArray.from_arrays([pa.array(values, pa.string()), pa.array(cuts, pa.int32())], ["text", "cuts"])

    return compute


def remove_leaks(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
    item_text: str = "text", window: int = 10, block_chars: int = 4 << 20,
) -> DataFrame:
    """``docs`` without the benchmark passages in their texts: ``find_leaks``
    finds none in the result.  A text that held nothing else goes as a row; all
    other rows, null texts too, and all columns stay."""
    names, cut = docs.columns, free_name(docs, "cut")
    blocks = list(phrase_blocks(benchmark, item_column, item_text, window, block_chars))
    total = free_name(docs, "cuts")
    while True:
        docs = docs.withColumn(total, F.lit(0))
        for phrases in blocks:
            docs = annotate(docs, text_column, cut, "text string, cuts int", _remove(phrases)).where(f"{cut}.text is not null or {cut}.cuts = 0")
            docs = docs.withColumns({text_column: F.col(f"{cut}.text"), total: F.col(total) + F.col(f"{cut}.cuts")}).drop(cut)
        if len(blocks) == 1:
            return docs.select(names)
        shared_dir(docs.sparkSession)
        docs = docs.checkpoint()  # a cut for one block may make a passage of another
        if docs.where(F.col(total) > 0).isEmpty():
            return docs.select(names)


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in each of the documents."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, base, "benchmark"))
    return found.select(
        "doc_id", "leaks.n_words", "leaks.n_hit", F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"), (F.col("leaks.n_hit") > 0).alias("contaminated"))
