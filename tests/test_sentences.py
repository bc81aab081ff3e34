"""Sentence splitting on marked examples, and extracts against a plain
search."""

import random
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from ledeworks.functions.text import normalize, tokenize
from ledeworks.operators import extracts, sentences
from ledeworks.plans import pages as page_jobs


def marked(seed=6):
    """Texts made up for the test, as lists of their sentences."""
    rng = random.Random(seed)
    nouns = "river garden teacher village market winter doctor bridge morning station letter window".split()
    verbs = "opened reached followed carried painted crossed".split()
    names = "Smith Keller Moreau Novak".split()
    def sentence():
        a, b, c = rng.choice(nouns), rng.choice(verbs), rng.choice(nouns)
        return rng.choice([
            f"The {a} {b} the {c}.", f"Later Dr. {rng.choice(names)} {b} the {a}.", f"Some {a}s, e.g. the {c}, {b} it.", f"In the {a} Mr. {rng.choice(names)} {b} a {c}!",
            f"See vol. {rng.randint(1, 30)} for the {a}.", f"They sold {a}s, {c}s, etc.", f"Was it the {a} that {b} the {c}?", f"He {b} the {a} in {rng.randint(1900, 2000)}.",
            f"It was later, they say, that he and some others see the {a}."])
    return [[sentence() for _ in range(rng.randint(1, 12))] for _ in range(300)]


def test_better_than_splitting_on_periods(spark):
    texts = marked()
    rows = spark.createDataFrame([(i, " ".join(s)) for i, s in enumerate(texts)], "id long, text string")
    got = {}
    for r in sentences.split_sentences(rows).orderBy("id", "n").collect():
        got.setdefault(r.id, []).append(r.sentence)
    assert all(" ".join(got[i]) == " ".join(s) for i, s in enumerate(texts))
    plain = lambda s: [p + "." for p in " ".join(s).split(". ")]
    right = sum(len(set(got[i]) & set(s)) for i, s in enumerate(texts)) / sum(len(set(s)) for s in texts)
    usual = sum(len(set(plain(s)) & set(s)) for s in texts) / sum(len(set(s)) for s in texts)
    print(f"whole sentences found: {right:.3f}, split on periods: {usual:.3f}")
    assert right > 0.97 and right > usual + 0.2
    found = {r.word for r in sentences.abbreviations(sentences.word_counts(rows)).collect()}
    assert {"dr", "mr", "e.g", "vol", "etc"} <= found and not found & {"river", "it", "the"}


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n\n "), (4, "no end mark"), (5, "One line\nanother. \"Quoted!\" He left."), (6, "..."), (5, "Same number. Other key.")]
    table = spark.createDataFrame([(i, k, t) for k, (i, t) in enumerate(rows)], "id long, part int, text string")
    got = [(r.part, r.n, r.sentence) for r in sentences.split_sentences(table, ("id", "part")).orderBy("part", "n").collect()]
    assert got == [(3, 1, "no end mark"), (4, 1, "One line"), (4, 2, "another."), (4, 3, '"Quoted!"'), (4, 4, "He left."), (5, 1, "..."), (6, 1, "Same number."), (6, 2, "Other key.")]
    assert sentences.split_sentences(table.where("false")).count() == 0


def test_sentences_of_the_dump_keep_the_text(spark, odd):
    rows = page_jobs.sentence_boundaries(spark, odd).collect()
    assert rows and len({(r.id, r.section, r.n) for r in rows}) == len(rows)
    assert all(r.sentence.strip() == r.sentence != "" for r in rows)


def searched(summary, body):
    """The same choice by scoring every set anew."""
    if not summary:
        return [], None
    def score(some):
        words = [t for i in some for t in body[i]]
        return Fraction(2 * sum((Counter(summary) & Counter(words)).values()), len(summary) + len(words))
    chosen = []
    while len(chosen) < len(body):
        best = max((i for i in range(len(body)) if i not in chosen), key=lambda i: (score([*chosen, i]), -i))
        if score([*chosen, best]) <= score(chosen):
            break
        chosen.append(best)
    return sorted(chosen), float(score(chosen))


def test_extracts_equal_a_plain_search(spark, odd):
    rng = random.Random(8)
    for _ in range(500):
        summary, body = rng.choices("abcde", k=rng.randint(0, 8)), [rng.choices("abcdefg", k=rng.randint(0, 5)) for _ in range(rng.randint(0, 7))]
        assert extracts.pick_sentences(summary, body) == searched(summary, body)
    docs = spark.read.parquet(f"{odd}/documents.parquet").where(F.length("text") < 3000).limit(150)
    first = F.substring_index("text", "\n", 1)
    pages = docs.select(F.col("doc_id").alias("id"), first.alias("summary"), F.substr("text", F.length(first) + 2).alias("body"))
    pages = pages.union(spark.createDataFrame([(-1, "Café olé", "x. CAFE. ole x y. y"), (-2, "one", None), (-3, None, "x")], pages.schema)).cache()
    words = lambda c: tokenize(normalize(c))
    plain = pages.select("id", words(F.col("summary")).alias("s"), F.transform(F.split(F.coalesce("body", F.lit("")), r"\.", -1), words).alias("b")).collect()
    want = sorted((r.id, *searched(r.s, r.b)) for r in plain)
    got = sorted((r.id, r.sentences, r.score) for r in extracts.extractive_summaries(pages).collect())
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert all(g[2] == w[2] or abs(g[2] - w[2]) < 1e-12 for g, w in zip(got, want))
    assert (-1, [1], 2 / 3) in got and (-2, [], 0.0) in got and (-3, [], None) in got


def test_each_text_is_cut_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    texts = spark.createDataFrame([(i, "Mr. Li came. He left.") for i in range(20)], "id long, text string")
    assert sentences.split_sentences(texts.withColumn("text", counted("text"))).count() >= 20
    assert read.value == 40  # once for the words and once for the sentences
