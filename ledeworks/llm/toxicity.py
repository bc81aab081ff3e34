"""Toxicity scores by weak supervision.

1. A lexicon is drawn from a sample of labelled texts: words and word starts
   that occur almost only in toxic ones.
2. Its parts, a list of insults and some patterns are *voters*.  A generative
   label model finds each voter's accuracy and which voters agree more than
   chance allows, and gives every sampled text a probability.
3. A linear classifier over the lexicon is trained on these probabilities and
   scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledeworks.llm.annotate import annotate
from ledeworks.llm.words import ALPHANUMERIC, shingles, utf8, word_hashes
from ledeworks.session import shared_dir
from ledeworks.sources.tables import read_table

INSULTS = "idiot moron stupid loser scum trash pathetic worthless disgusting clown imbecile dumb filthy vermin".split()
STARTS = (4, 5, 6, 7)  # lengths of word starts, in bytes
GROUPS = 8  # voters that share the lexicon


def word_terms(word: bytes) -> list[bytes]:
    """The word and its starts, which end with a star."""
    return [word, *(word[:n] + b"*" for n in STARTS if len(word) > n)]


def text_words(text: bytes | None) -> set[bytes]:
    return set((text or b"").translate(ALPHANUMERIC).split())


def _sketches(batch: pa.RecordBatch, texts: pa.Array) -> pa.Array:
    """The least hash of a text's three-word runs: mostly equal in copies with
    small changes, which would otherwise lift all of their words."""
    least = (shingles(word_hashes((t or b"").translate(ALPHANUMERIC).split()), 3)[:1] for t in utf8(texts))
    return pa.array([int(x[0] >> np.uint64(1)) if len(x) else None for x in least], pa.int64())


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of a batch each term occurs."""
    for batch in batches:
        counts: dict[bytes, list[int]] = {}
        for toxic, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            for term in {t for w in text_words(text) for t in word_terms(w)}:
                counts.setdefault(term, [0, 0])[toxic] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), *(pa.array([c[k] for c in counts.values()], pa.int64()) for k in (0, 1))],
            ["term", "clean", "toxic"])


def label_model(votes: np.ndarray, share: float, rounds: int = 50) -> np.ndarray:
    """Probability of the toxic class for each row of 0/1 votes.

    Expectation maximisation over a hidden class finds how often each voter
    fires in either class.  Voters whose votes stay correlated within the
    classes say much the same, so each counts by one over its correlated
    company."""
    weight = np.ones(votes.shape[1])
    posterior = np.clip(votes.mean(1) * 4, 0.02, 0.98)
    for step in range(rounds):
        fires = [(votes * p[:, None]).sum(0) + a for p, a in ((1 - posterior, 0.1), (posterior, 1.0))]
        totals = [(1 - posterior).sum() + 10, posterior.sum() + 2]
        clean, toxic = fires[0] / totals[0], fires[1] / totals[1]
        odds = votes @ (weight * np.log(toxic / clean)) + (1 - votes) @ (weight * np.log((1 - toxic) / (1 - clean)))
        posterior = 1 / (1 + np.exp(-np.clip(odds + np.log(share / (1 - share)), -30, 30)))
        if step == rounds // 2:
            rest = votes - np.outer(posterior, toxic) - np.outer(1 - posterior, clean)
            spread = np.sqrt((rest**2).mean(0)) + 1e-9
            weight = 1 / np.maximum(1, np.clip((rest.T @ rest) / len(rest) / np.outer(spread, spread), 0, 1).sum(0))
    return posterior


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of terms, and the score without any."""

    weights: dict[bytes, float]
    bias: float

    def score(self, words: set[bytes], memory: dict[bytes, tuple]) -> float:
        """``memory`` keeps the known terms of words seen before."""
        found: set[bytes] = set()
        for word in words:
            terms = memory.get(word)
            if terms is None:
                if len(memory) >= 200_000:
                    memory.clear()
                terms = memory[word] = tuple(t for t in word_terms(word) if t in self.weights)
            if terms:
                found.update(terms)
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[t] for t in sorted(found)), -30, 30))))


def _fit(rows: list[np.ndarray], target: np.ndarray, terms: int, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse 0/1 rows with soft labels."""
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    columns, owners = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64), np.repeat(np.arange(len(rows)), sizes)
    weights, bias, seen, turns = np.zeros(terms), -3.0, np.full(terms, 1e-12), 1e-12
    balance = np.where(target > 0.5, 0.5 / max(1, (target > 0.5).sum()), 0.5 / max(1, (target <= 0.5).sum()))
    for _ in range(steps):  # each weight has its own step size, so rare terms learn as fast as common ones
        guess = 1 / (1 + np.exp(-np.clip(bias + np.bincount(owners, weights[columns], len(rows)), -30, 30)))
        error = (guess - target) * balance
        slope, turn = np.bincount(columns, error[owners], terms) + 1e-6 * weights, error.sum()
        seen, turns = seen + slope**2, turns + turn**2
        weights, bias = np.maximum(weights - 0.5 * slope / np.sqrt(seen), 0), bias - 0.5 * turn / np.sqrt(turns)
    return weights, float(bias)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
    most_labelled: int = 20_000, most_terms: int = 20_000,
) -> ToxicityModel:
    """Train on at most ``most_labelled`` labelled texts (those with the
    smallest hashed ids), with a lexicon of at most ``most_terms`` terms.
    Rows without an id or label are left out.  Without labelled texts the
    insults alone decide."""
    shared_dir(docs.sparkSession)
    chosen = labels.where(F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
    chosen = chosen.dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most_labelled)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = annotate(texts.join(F.broadcast(chosen), "id").select("toxic", "text"), "text", "sketch", "long", _sketches)
    sample = sample.dropDuplicates(["sketch"]).select("toxic", "text").checkpoint()
    n = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not n.get(0) or not n.get(1):
        return ToxicityModel({w.encode(): 4.0 for w in INSULTS}, -2.0)
    counts = sample.mapInArrow(_term_counts, "term binary, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = F.expr(f"(toxic + 0.5) / {n[1] + 1} / ((clean + 0.5) / {n[0] + 1})")
    strong = counts.withColumn("odds", odds).where(F.expr(f"toxic >= {max(3, n[1] / 100)} and odds >= 20")).orderBy(F.desc("odds"), "term").limit(most_terms)
    lexicon = sorted({bytes(r.term) for r in strong.collect()} | {w.encode() for w in INSULTS})
    number = {t: i for i, t in enumerate(lexicon)}

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [sorted({number[t] for w in text_words(x) for t in word_terms(w) if t in number}) for x in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int32()))], ["toxic", "terms"])

    found = sample.mapInArrow(votes, "toxic int, terms array<int>").collect()  # a few numbers for each sampled text
    rows = [np.array(r.terms, np.int64) for r in found]
    starts = np.array([t.endswith(b"*") for t in lexicon])
    insults = np.array([t.decode(errors="ignore") in INSULTS for t in lexicon])
    group = np.arange(len(lexicon)) % GROUPS
    voters = np.array([
        [*(bool((group[r] == g).any()) for g in range(GROUPS)), insults[r].any(), starts[r].sum() > 1, (~starts[r]).sum() > 1, len(r) > 3]
        for r in rows], float)
    posterior = label_model(voters, n[1] / (n[0] + n[1]))
    weights, bias = _fit(rows, posterior, len(lexicon))
    return ToxicityModel({t: float(w) for t, w in zip(lexicon, weights) if w > 0}, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``into`` from 0 to 1, higher for toxic texts.
    Null and empty texts get the score of a text without any known term."""
    memory: dict[bytes, tuple] = {}
    score = lambda text: model.score(text_words(text), memory)
    return annotate(docs, text_column, into, "double", lambda batch, texts: pa.array(map(score, utf8(texts)), pa.float64()))


def held_out(id_column: str = "doc_id"):
    """Whether a document's labels are kept for tests: a third of all ids."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, base: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of each document, learned from the labels not held out."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, base, "labels").where(~held_out()))
    scored = score_toxicity(docs, model, into="score")
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
