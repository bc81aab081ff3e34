"""Quality scores by a factorisation machine.

A text is described by its words, hashed into buckets, by statistics of its
structure (each cut into bins) and by optional numeric columns beside it.  The
machine gives every feature a weight and a short vector; two features that
occur together add the product of their vectors.  All these pairs are summed in
linear time: half of the squared sum of the vectors less the sum of their
squares.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledeworks.llm.annotate import annotate
from ledeworks.llm.words import SPACED, distinct, mix, utf8, word_hashes
from ledeworks.session import shared_dir
from ledeworks.sources.tables import read_table

BUCKETS = 1 << 14  # of hashed words
BINS = 12  # of each statistic
RANK = 6  # length of the vectors
ROWS = 64  # texts that are scored at once
STATISTICS = (
    "words", "word length", "distinct words", "commonest word", "repeated pairs", "distinct lines", "words per line",
    "capitals", "digits", "sentence marks", "other signs", "words with a sign at the end", "non-ASCII bytes",
)
KINDS = np.array(["Aa"[chr(b).islower()] if chr(b).isalpha() and b < 128 else "0" if chr(b).isdigit() and b < 128 else " " if chr(b).isspace() and b < 128
                  else "." if chr(b) in ".,;:!?'\"-()" else "#" if b < 128 else "~" for b in range(256)])
SPACE, DIGIT, UPPER, MARK, SIGN, OTHER = (KINDS == k for k in " 0A.#~")


def describe_text(text: bytes | None) -> tuple[list[float], np.ndarray]:
    """The values of ``STATISTICS`` and the distinct buckets of the words.
    A text without words has zeros and no buckets."""
    text = text or b""
    hashes = word_hashes(text.translate(SPACED).split())
    n = len(hashes)
    if not n:
        return [0.0] * len(STATISTICS), hashes.astype(np.int32)
    ordered = np.sort(hashes)
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    pairs = distinct(mix(hashes[1:] + mix(hashes[:-1])))
    lines = [line for line in text.split(b"\n") if line.strip()]
    letters = np.frombuffer(text, np.uint8)
    counts = np.bincount(letters, minlength=256)
    ends = letters[np.flatnonzero(SPACE[letters]) - 1]  # what stands before white space
    statistics = [
        np.log(n), (len(text) - counts[SPACE].sum()) / n, len(starts) / n, np.diff(np.r_[starts, n]).max() / n, 1 - len(pairs) / max(1, n - 1),
        len(set(lines)) / len(lines), np.log(n / len(lines)), *(counts[kind].sum() / len(text) for kind in (UPPER, DIGIT, MARK, SIGN)),
        (MARK | SIGN)[ends].sum() / n, counts[OTHER].sum() / len(text),
    ]
    return statistics, distinct((ordered[starts] % np.uint64(BUCKETS)).astype(np.int32))


@dataclass(frozen=True)
class FactorisationMachine:
    """``edges`` cut the statistics into bins; ``weights`` and ``vectors`` have
    a row for each bucket and bin."""

    edges: list[np.ndarray]
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def features(self, statistics: np.ndarray, buckets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature numbers of all rows, their values and where rows start.
        The words of a text weigh as much as one statistic together."""
        bins = np.array([np.searchsorted(e, statistics[:, k], "right") for k, e in enumerate(self.edges)]).T
        bins = bins + BUCKETS + np.arange(len(self.edges)) * (BINS + 1)
        numbers = np.concatenate([x for row in zip(bins, buckets) for x in row]).astype(np.int64)
        sizes = np.array([len(b) for b in buckets])
        values = np.ones(len(numbers))
        starts = np.r_[0, np.cumsum(sizes + len(self.edges))][:-1]
        for start, size in zip(starts + len(self.edges), sizes):
            values[start : start + size] = 1 / np.sqrt(max(1, size))
        return numbers, values, starts

    def odds(self, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of rows, and the sum of their vectors."""
        parts = self.vectors[numbers] * values[:, None]
        total = np.add.reduceat(parts, starts)
        pairs = (total**2 - np.add.reduceat(parts**2, starts)).sum(1) / 2
        return self.bias + np.add.reduceat(self.weights[numbers] * values, starts) + pairs, total

    def score(self, statistics: np.ndarray, buckets: Sequence[np.ndarray]) -> np.ndarray:
        """Probability of the label 1 for each row."""
        found = [self.odds(*self.features(statistics[a : a + ROWS], buckets[a : a + ROWS]))[0] for a in range(0, len(buckets), ROWS)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([*found, np.zeros(0)]), -30, 30)))


def fit_machine(
    statistics: np.ndarray, buckets: list[np.ndarray], target: np.ndarray, turns: int = 8, step: float = 0.1, seed: int = 1,
) -> FactorisationMachine:
    """Train by gradient steps over small groups of rows, each weight with a
    step size of its own."""
    random = np.random.default_rng(seed)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in statistics.T]
    size = BUCKETS + len(edges) * (BINS + 1)
    share = np.clip(target.mean(), 0.01, 0.99)
    weights, vectors = np.zeros(size), random.normal(0, 0.05, (size, RANK))
    machine = FactorisationMachine(edges, float(np.log(share / (1 - share))), weights, vectors)
    seen, seen_vectors = np.full(size, 1e-3), np.full((size, RANK), 1e-3)
    for _ in range(turns):
        order = random.permutation(len(target))
        for at in range(0, len(order), ROWS):
            rows = order[at : at + ROWS]
            numbers, values, starts = machine.features(statistics[rows], [buckets[r] for r in rows])
            odds, total = machine.odds(numbers, values, starts)
            error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target[rows]
            owner = np.repeat(np.arange(len(rows)), np.diff(np.r_[starts, len(numbers)]))
            slope = error[owner] * values
            used, place = np.unique(numbers, return_inverse=True)
            turn = np.bincount(place, slope) / len(rows) + 1e-4 * weights[used]
            bend = slope[:, None] * (total[owner] - vectors[numbers] * values[:, None])
            bend = np.stack([np.bincount(place, b) for b in bend.T], 1) / len(rows) + 1e-4 * vectors[used]
            seen[used] += turn**2
            seen_vectors[used] += bend**2
            weights[used] -= step * turn / np.sqrt(seen[used])
            vectors[used] -= step * bend / np.sqrt(seen_vectors[used])
    return machine


def _described(batch: pa.RecordBatch, texts: pa.Array, metadata: Sequence[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Statistics (with the metadata columns, null as -1) and buckets."""
    found = [describe_text(t) for t in utf8(texts)]
    extra = [np.array([-1.0 if v is None else float(v) for v in batch.column(batch.schema.get_field_index(c)).to_pylist()]) for c in metadata]
    return np.column_stack([np.array([s for s, _ in found], float).reshape(len(found), len(STATISTICS)), *extra]), [b for _, b in found]


def train_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
    metadata: Sequence[str] = (), most_labelled: int = 10_000,
) -> FactorisationMachine:
    """Train on at most ``most_labelled`` labelled texts: those with the
    smallest hashed ids.

    ``metadata`` names numeric columns of ``docs`` to learn from besides the
    text.  Rows without an id or a label of 0 or 1 are left out.  Without any
    labelled text every score is one half."""
    shared_dir(docs.sparkSession)
    chosen = labels.where(F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_label"))
    chosen = chosen.dropna().dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(most_labelled)
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"), *[F.col(c).cast("double").alias(f"_m{k}") for k, c in enumerate(metadata)])
    names = [f"_m{k}" for k in range(len(metadata))]

    def describe(batch: pa.RecordBatch, texts: pa.Array) -> pa.Array:
        statistics, buckets = _described(batch, texts, names)
        return pa.array([{"s": s.tobytes(), "b": b.tobytes()} for s, b in zip(statistics, buckets)], pa.struct([("s", pa.binary()), ("b", pa.binary())]))

    sample = annotate(texts.join(F.broadcast(chosen), "_id"), "_text", "_found", "struct<s:binary,b:binary>", describe)
    rows = sample.select("_id", "_label", "_found.s", "_found.b").collect()  # some numbers for each sampled text
    rows.sort(key=lambda r: (r[0], r[1], r.s, r.b))
    width = len(STATISTICS) + len(metadata)
    if not rows:
        return FactorisationMachine([np.zeros(0)] * width, 0.0, np.zeros(BUCKETS + width * (BINS + 1)), np.zeros((BUCKETS + width * (BINS + 1), RANK)))
    statistics = np.frombuffer(b"".join(r.s for r in rows)).reshape(len(rows), width)
    return fit_machine(statistics, [np.frombuffer(r.b, np.int32) for r in rows], np.array([r[1] for r in rows], float))


def score_quality(
    docs: DataFrame, model: FactorisationMachine, text_column: str = "text", into: str = "quality", metadata: Sequence[str] = (),
) -> DataFrame:
    """``docs`` with a column ``into`` from 0 to 1, higher for better texts.

    ``metadata`` must be that of the training.  Null, empty and blank texts
    are scored by their lack of words; equal rows get equal scores.  Other
    columns stay, but one named like ``into`` is replaced."""
    score = lambda batch, texts: pa.array(model.score(*_described(batch, texts, metadata)), pa.float64())
    return annotate(docs, text_column, into, "double", score)


def held_out(id_column: str = "doc_id"):
    """Whether a document's labels are kept for tests: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_scores(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Quality of each document, learned from the labels not held out."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = train_quality(docs, read_table(spark, base, "labels").where(~held_out()))
    scored = score_quality(docs, model, into="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
