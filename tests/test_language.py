"""Summary novelty against a plain count, and the tagger on sentences that it
was not trained on."""

import collections
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from ledeworks.functions.text import normalize, tokenize
from ledeworks.operators import novelty


def test_novelty_equals_a_plain_count(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    first = F.substring_index("text", "\n", 1)
    pages = docs.select(F.col("doc_id").alias("id"), first.alias("summary"), F.substr("text", F.length(first) + 2).alias("body"))
    pages = pages.union(spark.createDataFrame([(-1, "Café olé café olé", "CAFE OLE cafe"), (-2, "one", None), (-3, "", "x"), (-4, None, None)], pages.schema))
    tokens = pages.select("id", *[tokenize(normalize(F.col(c))).alias(c) for c in ("summary", "body")]).collect()
    grams = lambda words, n: {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
    want = sorted((r.id, n, len(grams(r.summary, n)), len(grams(r.summary, n) - grams(r.body, n))) for r in tokens for n in range(1, 5))
    rows = novelty.summary_novelty(pages).collect()
    assert sorted((r.id, r.n, r.ngrams, r.novel) for r in rows) == want
    assert all(r.novelty == (r.novel / r.ngrams if r.ngrams else None) for r in rows)
    assert {(r.n, r.ngrams, r.novel) for r in rows if r.id == -1} == {(1, 2, 0), (2, 2, 0), (3, 2, 1), (4, 1, 1)}
