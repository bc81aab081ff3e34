"""Ranked lexical search: the best documents of a corpus for each query text.

1. One scan turns the documents into *shards*: posting lists of the query
   terms over some thousand documents.  Counts of the whole corpus follow.
2. In each shard, every posting list gets a sparse table that answers range
   maximum queries: the highest impact of a term in any interval of documents.
   Their sum over a query's terms bounds all scores in the interval.
3. Intervals are opened best first.  The document where one term has its
   highest impact is scored, and the intervals on both sides of it remain.  The
   search ends when no bound reaches the scores found.
4. Spark merges the best documents of all shards.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledeworks.llm.annotate import slices
from ledeworks.llm.words import ALPHANUMERIC, utf8
from ledeworks.session import fresh_dir
from ledeworks.sources.tables import read_table

OPENED = 128  # intervals that are opened at once
SHARD = 32 << 20  # bytes of text in a shard
HAVING = pa.list_(pa.struct([("term", pa.int32()), ("docs", pa.int64())]))
LENGTH_SHARE = 75  # percent of the length in the normalisation


def terms_of(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters, digits and other characters
    beyond ASCII."""
    return (text or b"").translate(ALPHANUMERIC).split()


@dataclass(frozen=True)
class CorpusCounts:
    """Documents with a term, all their terms, and each term's documents."""

    documents: int
    terms: int
    having: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * n + 1))) for n in self.having.tolist()], np.int64)


class Shard:
    """Posting lists with range maxima.  ``terms``, ``docs`` and ``times`` say
    how often a term occurs in a document, ordered by term and document;
    ``lengths`` are those of all documents."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, times: np.ndarray, lengths: np.ndarray, counts: CorpusCounts):
        self.size = len(lengths)
        self.docs = docs.astype(np.int64)
        self.places = terms * np.int64(self.size) + docs
        self.offsets = np.searchsorted(terms, np.arange(len(counts.having) + 1))
        norm = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths.astype(np.int64) * counts.documents // max(1, counts.terms)
        times = times.astype(np.int64)
        self.impacts = 1_000_000_000 * times // (1000 * times + 8 * norm[docs])
        # An entry holds an impact and where it is; each level looks twice as far.
        levels = [self.impacts << 32 | np.arange(len(docs))]
        longest = int(np.diff(self.offsets).max(initial=1))
        while 2 ** len(levels) <= longest:
            last, step = levels[-1], 2 ** (len(levels) - 1)
            levels.append(np.r_[np.maximum(last[:-step], last[step:]), last[-step:]])
        self.table = np.concatenate(levels)

    def maxima(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest impact between the postings ``left`` and ``right``
        (exclusive), and the document that has it; 0 if there are none."""
        some = right > left
        level = np.frexp(np.where(some, right - left, 1).astype(float))[1].astype(np.int64) - 1
        row = level * len(self.docs)
        last = len(self.docs) - 1
        found = np.maximum(self.table[row + np.minimum(left, last)], self.table[row + np.clip(right - (1 << level), 0, last)])
        return np.where(some, found >> 32, 0), self.docs[found & 0xFFFFFFFF]

    def best(self, terms: np.ndarray, factors: np.ndarray, most: int, floor: int) -> list[tuple[int, int]]:
        """The ``most`` documents of highest score, as (score, document), ties
        by document; those below ``floor`` may be missing.  ``factors`` weigh
        the impacts of ``terms``."""
        here = self.offsets[terms + 1] > self.offsets[terms]
        terms, factors = terms[here], factors[here]
        if not len(terms):
            return []
        left, right = self.offsets[terms][None], self.offsets[terms + 1][None]
        start = np.zeros(1, np.int64)
        found = np.zeros((0, 2), np.int64)  # score below zero, document: in order of rank
        impact, where = self.maxima(left, right)
        bound, split = (impact * factors).sum(1), np.take_along_axis(where, (impact * factors).argmax(1)[:, None], 1)[:, 0]
        while True:
            worst = tuple(found[most - 1]) if len(found) >= most else (0, 0)
            alive = (bound > 0) & (bound >= floor) & ((-bound < worst[0]) | ((-bound == worst[0]) & (start < worst[1])) | (len(found) < most))
            if not alive.any():
                return [(-s, d) for s, d in found.tolist()]
            left, right, start, bound, split = left[alive], right[alive], start[alive], bound[alive], split[alive]
            order = np.lexsort((start, -bound)) if len(bound) > OPENED else np.arange(len(bound))
            top, rest = order[:OPENED], order[OPENED:]
            doc = split[top]
            at = np.searchsorted(self.places, terms * np.int64(self.size) + doc[:, None])
            at = np.clip(at, left[top], right[top])
            held = (at < right[top]) & (self.docs[np.minimum(at, len(self.docs) - 1)] == doc[:, None])
            scores = (np.where(held, self.impacts[np.minimum(at, len(self.docs) - 1)], 0) * factors).sum(1)
            found = np.r_[found, np.stack([-scores, doc], 1)]
            found = found[np.lexsort((found[:, 1], found[:, 0]))][:most]
            new_left, new_right = np.r_[left[top], at + held], np.r_[at, right[top]]
            impact, where = self.maxima(new_left, new_right)
            part = impact * factors
            left, right = np.r_[left[rest], new_left], np.r_[right[rest], new_right]
            start = np.r_[start[rest], start[top], doc + 1]
            bound = np.r_[bound[rest], part.sum(1)]
            split = np.r_[split[rest], np.take_along_axis(where, part.argmax(1)[:, None], 1)[:, 0]]


def build_shards(docs: DataFrame, id_column: str, text_column: str, vocabulary: dict[bytes, int], path: str) -> DataFrame:
    """Write posting lists of the terms in ``vocabulary``: one row for each
    ``SHARD`` bytes of text, its documents in the order of their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1, SHARD)):
            batch = batch.take(pc.sort_indices(batch.column(0), null_placement="at_start"))
            lengths, terms, times, sizes = [], [], [], []
            for text in utf8(batch.column(1)):
                words = terms_of(text)
                known = Counter(filter(vocabulary.__contains__, words))
                lengths.append(len(words))
                sizes.append(len(known))
                terms.append(np.fromiter(map(vocabulary.__getitem__, known), np.int32, len(known)))
                times.append(np.fromiter(known.values(), np.int32, len(known)))
            table = np.stack([np.concatenate(terms), np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), np.concatenate(times)])
            table = table[:, np.lexsort(table[1::-1])]
            terms, having = np.unique(table[0], return_counts=True)
            packed = [np.array(lengths, np.int32), *table]
            keys = pa.ListArray.from_arrays([0, len(batch)], batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [keys, *(pa.array([c.tobytes()], pa.binary()) for c in packed),
                 pa.array([sum(n > 0 for n in lengths)], pa.int64()), pa.array([sum(lengths)], pa.int64()),
                 pa.array([[{"term": int(t), "docs": int(n)} for t, n in zip(terms, having)]], HAVING)],
                ["keys", "lengths", "terms", "docs", "times", "documents", "n_terms", "having"])

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"keys array<{kind}>, lengths binary, terms binary, docs binary, times binary, documents long, n_terms long, having array<struct<term:int,docs:long>>"
    docs.select(id_column, text_column).mapInArrow(run, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def count_corpus(shards: DataFrame, terms: int) -> CorpusCounts:
    """Add up the counts of all shards: one number for each query term."""
    total = shards.agg(F.sum("documents"), F.sum("n_terms")).first()
    having = np.zeros(terms, np.int64)
    for row in shards.select(F.inline("having")).groupBy("term").agg(F.sum("docs")).collect():
        having[row[0]] = row[1]
    return CorpusCounts(total[0] or 0, total[1] or 0, having)


def _search(queries: list[Counter], vocabulary: dict[bytes, int], counts: CorpusCounts, most: int):
    weights = counts.weights()
    asked = []
    for query in queries:
        terms = np.array([vocabulary[t] for t in query], np.int64)
        asked.append((terms, weights[terms] * np.array(list(query.values()), np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high: list[list[int]] = [[] for _ in asked]  # the best scores of each query so far
        for batch in batches:
            for row in range(len(batch)):
                keys = batch.column(0)[row].values
                lengths, terms, docs, times = (np.frombuffer(batch.column(c)[row].as_py(), np.int32) for c in range(1, 5))
                shard = Shard(terms, docs, times, lengths, counts)
                rows = []
                for number, (terms, factors) in enumerate(asked):
                    found = shard.best(terms, factors, most, high[number][-1] if len(high[number]) == most else 0)
                    high[number] = sorted([*high[number], *(s for s, _ in found)], reverse=True)[:most]
                    rows += [(number, doc, score) for score, doc in found if score >= high[number][-1]]
                numbers, docs, scores = np.array(rows, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers.astype(np.int32)), keys.take(pa.array(docs)), pa.array(scores)], ["query", "id", "score"])

    return run


def search(
    docs: DataFrame, queries: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    query_id: str = "item_id", query_text: str = "text", most: int = 10, block_chars: int = 1 << 20,
) -> DataFrame:
    """The ``most`` documents of highest score above 0 for each query: its id,
    rank (from 1), the document's id and score.

    A score sums the weight of each query term, repeats included, times its
    saturated frequency in the document; both are integers.  Equal scores are
    ranked by id.  Rows with the same query id are one query of all their
    different texts; a query without known terms gives no rows.  Repeated
    documents each count and are ranked.  Null texts have no terms.  Other
    columns are ignored.  Queries are sent to the tasks in blocks of about
    ``block_chars`` characters, so there may be any number."""
    spark = docs.sparkSession
    asked = queries.select(F.col(query_id).alias("_query"), F.col(query_text).alias("_text"))
    blocks = (asked.agg(F.sum(F.length("_text"))).first()[0] or 0) // block_chars + 1
    parts = []
    for block in range(blocks):
        texts: dict = {}
        for row in asked.where(F.pmod(F.xxhash64("_query"), F.lit(blocks)) == block).distinct().collect():
            texts.setdefault(row[0], Counter()).update(terms_of((row[1] or "").encode()))
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*texts.values())))}
        shards = build_shards(docs, id_column, text_column, vocabulary, fresh_dir(spark, "postings"))
        run = _search(list(texts.values()), vocabulary, count_corpus(shards, len(vocabulary)), most)
        kind = docs.schema[id_column].dataType.simpleString()
        found = shards.select("keys", "lengths", "terms", "docs", "times").mapInArrow(run, f"query int, id {kind}, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        names = spark.createDataFrame(list(enumerate(texts)), f"query int, name {asked.schema['_query'].dataType.simpleString()}")
        parts.append(ranked.join(F.broadcast(names), "query").select(F.col("name").alias(query_id), "rank", F.col("id").alias(id_column), "score"))
    while len(parts) > 1:
        parts.append(parts.pop(0).union(parts.pop(0)))
    return parts[0]


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
