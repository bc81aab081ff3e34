"""Search against a plain scoring of all documents, and quality scores on
labels that training did not see."""

import collections
import math
import re

from pyspark.sql import functions as F

from ledeworks.llm import quality_model, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def low(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, most=10):
    """Score each document for each item: (item, rank, document, score)."""
    counts = [(i, collections.Counter(low(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    having = collections.Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 100 - 75 + 75 * sum(c.values()) * n_docs // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                for t in low(text) if t in c)
            scores.append((-score, doc))
        out += [(item, k + 1, doc, -s) for k, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:most])]
    return sorted(out)


def test_search_equals_plain_scoring(spark, odd, monkeypatch):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    docs = docs.union(docs.where("doc_id < 40"))  # repeated rows
    items = spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text")
    items = items.union(spark.createDataFrame([(900, "The the OF of, und"), (901, ""), (902, None), (903, "never-seen wörd")], items.schema))
    want = plain_ranking([(r.doc_id, r.text) for r in docs.collect()], [tuple(r) for r in items.collect()])
    assert len(want) > 300
    found = lambda **options: sorted(tuple(r) for r in ranked_search.search(docs, items, **options).collect())
    assert found() == want
    monkeypatch.setattr(ranked_search, "SHARD", 20_000)
    assert found(block_chars=2_000) == want
    assert ranked_search.search(docs.where("false"), items).count() == 0
    assert ranked_search.search(docs, items.where("false")).count() == 0


def test_quality_on_held_out_labels(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = quality_model.document_scores(spark, base).where("held_out").join(labels, "doc_id")
    n = collections.Counter({(r.quality, r.predicted): r["count"] for r in rows.groupBy("quality", "predicted").count().collect()})
    assert n[0, 0] > 0.9 * (n[0, 0] + n[0, 1]) and n[1, 1] > 0.98 * (n[1, 1] + n[1, 0])


def test_quality_of_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    extra = spark.createDataFrame([(-1, ""), (-2, None), (-3, " \n "), (-4, "x " * 300_000), (-4, "x " * 300_000)], "doc_id long, text string")
    docs = docs.unionByName(extra, allowMissingColumns=True).withColumn("quality", F.lit("kept out of the way"))
    labels = spark.read.parquet(f"{odd}/labels.parquet")
    for known in (labels, labels.where("false")):
        model = quality_model.train_quality(docs, known, metadata=["n_chars"])
        scored = quality_model.score_quality(docs, model, into="score", metadata=["n_chars"])
        assert scored.columns == [*docs.columns, "score"]
        rows = scored.select("doc_id", "score").collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
        assert len({r.score for r in rows if r.doc_id == -4}) == 1
    assert quality_model.score_quality(docs.where("false"), model, metadata=["n_chars"]).count() == 0


def test_pairs_are_summed_by_the_identity():
    import numpy as np

    rng = np.random.default_rng(3)
    vectors, weights = rng.normal(size=(9, 4)), rng.normal(size=9)
    machine = quality_model.FactorisationMachine([], 0.5, weights, vectors)
    numbers, values = np.array([0, 3, 5, 8, 1, 2]), rng.normal(size=6)
    got, _ = machine.odds(numbers, values, np.array([0, 4]))
    for row, part in zip(got, (range(4), range(4, 6))):
        pairs = sum(vectors[numbers[a]] @ vectors[numbers[b]] * values[a] * values[b] for a in part for b in part if a < b)
        assert np.isclose(row, 0.5 + sum(weights[numbers[a]] * values[a] for a in part) + pairs)
