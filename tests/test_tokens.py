"""Lemmatization, vocabulary and statistics against pandas computations."""

import os
import tracemalloc

import pandas as pd
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from ledeworks.functions import text as T
from ledeworks.operators import stats as st
from ledeworks.operators import vocabulary as voc
from ledeworks.operators.lemmas import MAX_STOP_WORDS, Lemmatizer, export_lemmas, lemmatize_pages, stop_word_list, without_stop_words


@pytest.fixture(scope="module")
def pages(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    nl = F.instr("text", "\n")
    return docs.select(
        F.col("doc_id").alias("id"), F.concat(F.lit("Doc "), F.col("doc_id").cast("string")).alias("title"),
        F.when(nl > 0, F.expr("substring(text, 1, instr(text, '\n') - 1)")).otherwise(F.col("text")).alias("summary"),
        F.when(nl > 0, F.expr("substring(text, instr(text, '\n') + 1)")).otherwise(F.lit("")).alias("body"),
    )


@pytest.fixture(scope="module")
def reference(small):
    lex = pd.read_parquet(os.path.join(small, "lexicon.parquet"))
    stops = set(pd.read_parquet(os.path.join(small, "stop_words.parquet")).word)
    return dict(zip(lex.form, lex.lemma)), stops


@pytest.fixture(scope="module")
def lemmatized(spark, small, pages):
    lem = Lemmatizer(spark, spark.read.parquet(os.path.join(small, "lexicon.parquet")))
    stops = stop_word_list(spark.read.parquet(os.path.join(small, "stop_words.parquet")))
    return lemmatize_pages(pages, lem, stops)


@pytest.mark.parametrize("lemmas", [True, False])
def test_stop_lists_of_any_size(spark, lemmas):
    """A list beyond the bound gives what its relevant words give; repeated
    rows, empty and null arrays stay as they are."""
    rows = [(1, ["the", "old", "house", "12", "house"]), (1, ["the", "the"]), (1, ["the", "the"]), (2, []), (3, None), (None, ["house", "the"])]
    tokens = spark.createDataFrame(rows, "doc_id long, tokens array<string>")
    many = spark.range(MAX_STOP_WORDS + 1).select(F.concat(F.lit("w"), "id").alias("word")).union(spark.createDataFrame([("the",), ("the",)], "word string"))
    result = lambda stops: sorted(map(repr, without_stop_words(tokens, ["tokens"], stops, lemmas).collect()))
    assert result(many) == result(["the"])


def test_lemma_chain_matches_reference(spark, pages, lemmatized, reference):
    lex, stops = reference
    normalized = {r.id: (r.s, r.b) for r in pages.select(
        "id", T.normalize(F.col("summary")).alias("s"), T.normalize(F.col("body")).alias("b")).collect()}
    word = regex.compile(r"\A\p{L}{3,}\Z")
    number = regex.compile(T.NUMBER.replace("\\z", "\\Z"))

    def chain(text):
        out = []
        for t in regex.findall(T.TOKEN, text):
            lemma = lex.get(t, t)
            if word.match(lemma) and lemma not in stops:
                out.append(lemma)
            elif number.match(lemma):
                out.append("<NUMBER>")
        return out

    got = {r.id: (list(r.summary), list(r.body)) for r in lemmatized.collect()}
    assert set(got) == set(normalized)
    for i, (s, b) in normalized.items():
        assert got[i] == (chain(s), chain(b)), i


def test_vocabulary_counts(spark, lemmatized):
    rows = lemmatized.collect()
    want = pd.Series([t for r in rows for t in list(r.summary) + list(r.body)]).value_counts()
    vocab = {r.word: r["count"] for r in voc.vocabulary(lemmatized).collect()}
    assert vocab == want.to_dict()
    tokens = voc.corpus_tokens(lemmatized)
    assert tokens.count() == int(want.sum())
    top = voc.top_k(voc.vocabulary(lemmatized), 25).collect()
    ordered = sorted(vocab.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:25]
    assert [(r["rank"], r.word, r["count"]) for r in top] == [(i + 1, w, c) for i, (w, c) in enumerate(ordered)]
    assert {r.word for r in voc.min_count(voc.vocabulary(lemmatized), 3).collect()} == {w for w, c in vocab.items() if c >= 3}


def test_heavy_words_and_distinct(spark, lemmatized):
    rows = lemmatized.collect()
    counts = pd.Series([t for r in rows for t in list(r.summary) + list(r.body)]).value_counts()
    n = int(counts.sum())
    got = {r.word: r.count_estimate for r in voc.heavy_words(lemmatized.repartition(7)).collect()}
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0008 * n:
            assert w not in got
    for w, c in got.items():
        assert abs(c - counts[w]) <= 0.0002 * n
    est = voc.approx_distinct(voc.tokens_of(lemmatized), "word").first()[0]
    assert abs(est - len(counts)) <= 0.02 * len(counts)


def test_export_roundtrip(spark, lemmatized, tmp):
    path = tmp + "/lemmas"
    export_lemmas(lemmatized).write.mode("errorifexists").parquet(path)
    back = {r.id: (r.summary, r.body) for r in spark.read.parquet(path).collect()}
    want = {r.id: (" ".join(r.summary), " ".join(r.body)) for r in lemmatized.collect()}
    assert back == want
    with pytest.raises(Exception):
        export_lemmas(lemmatized).write.mode("errorifexists").parquet(path)


def test_describe_and_quantiles(spark, pages):
    lengths = st.page_lengths(pages)
    pdf = lengths.toPandas()
    got = {r.metric: r for r in st.describe(lengths, st.PAGE_LENGTH_METRICS).collect()}
    for m in st.PAGE_LENGTH_METRICS:
        assert got[m]["count"] == len(pdf)
        assert got[m]["mean"] == pytest.approx(pdf[m].mean())
        assert got[m]["stddev"] == pytest.approx(pdf[m].std(ddof=1))
        assert got[m]["min"] == pdf[m].min() and got[m]["max"] == pdf[m].max()
    n = len(pdf)
    for r in st.approx_quantiles(lengths, st.PAGE_LENGTH_METRICS).collect():
        col = pdf[r.metric].sort_values().reset_index(drop=True)
        lo = (col < r.value).sum()
        hi = (col <= r.value).sum()
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_join_paths_match_lookup_paths(spark, small, pages, lemmatized):
    lex = spark.read.parquet(os.path.join(small, "lexicon.parquet"))
    stops = spark.read.parquet(os.path.join(small, "stop_words.parquet"))
    joined = lemmatize_pages(pages, Lemmatizer(spark, lex, strategy="join"), stops, max_stop_words=0)
    a = {r.id: (list(r.summary), list(r.body)) for r in joined.collect()}
    b = {r.id: (list(r.summary), list(r.body)) for r in lemmatized.collect()}
    assert a == b


def test_numbered_lines_across_splits(spark, tmp):
    from ledeworks.sources.textfile import read_numbered_lines, write_single_text_file

    lines = spark.range(20000).select(
        F.col("id"), F.concat(F.lit("w"), F.col("id").cast("string"), F.lit("\t"), (F.col("id") % 13).cast("string")).alias("value"))
    path = tmp + "/lines"
    write_single_text_file(lines, path, [F.col("id").desc()])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = read_numbered_lines(spark, path)
        assert got.rdd.getNumPartitions() > 4
        rows = sorted((r.line_no, r.line) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [n for n, _ in rows] == list(range(1, 20001))
    assert [l for _, l in rows] == [f"w{i}\t{i % 13}" for i in range(19999, -1, -1)]


def test_heavy_words_with_pruning(spark, lemmatized):
    rows = lemmatized.collect()
    counts = pd.Series([t for r in rows for t in list(r.summary) + list(r.body)]).value_counts()
    n = int(counts.sum())
    support, error = 0.01, 0.004
    got = {r.word: r.count_estimate for r in voc.heavy_words(lemmatized.repartition(3), support, error).collect()}
    assert len(counts) > 3 * (int(2 / error) + 1)
    for w, c in counts.items():
        if c >= support * n:
            assert w in got
        if c < (support - error) * n:
            assert w not in got
    for w, c in got.items():
        assert counts[w] - error * n <= c <= counts[w]


def test_repeated_tokens_are_looked_up_in_place(spark):
    lookup = Lemmatizer(spark, spark.createDataFrame([("cats", "cat"), ("sat", "sit")], "form string, lemma string")).column
    few = spark.createDataFrame([(["cats", "sat", "cats"],), (None,), ([],), ([None, "on"],)], "t array<string>")
    assert [r[0] for r in few.coalesce(1).select(lookup("t")).collect()] == [["cat", "sit", "cat"], None, [], [None, "on"]]

    lemmatizer = Lemmatizer(spark, spark.createDataFrame([("cats", "cat")], "form string, lemma string"))
    many = pa.array([["cats", "sat"] * 10_000] * 100)
    tracemalloc.start()
    found = lemmatizer._udf.func(many)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[99].as_py()[:2] == ["cat", "sat"]
    assert peak < 2e6  # one byte for each token


def test_lemma_filter_in_place(spark):
    rows = [(["The", "cat", "12", "é", "x2", "été"],), (None,), ([],), (["3.5", "the", None],), (["of", "\U00020000" * 3, "1e5\n"],)]
    lemmas = spark.createDataFrame(rows, "t array<string>").coalesce(1)
    got = [r.t for r in without_stop_words(lemmas, ["t"], ["the"]).collect()]
    assert got == [["The", "cat", "<NUMBER>", "été"], None, [], ["<NUMBER>"], ["\U00020000" * 3]]


def test_lemma_lookup_and_filter_share_one_pass(spark, pages, small):
    lexicon = spark.createDataFrame([("cats", "cat")], "form string, lemma string")
    plan = lemmatize_pages(pages, Lemmatizer(spark, lexicon), ["the"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert "RLIKE(lambda" not in plan.split("ArrowEvalPython")[0]  # no pattern is matched token by token
