"""Sentences of a text, with abbreviations learned from the corpus.

A word is an abbreviation if it nearly always ends in a period: a likelihood
ratio compares that with the share of periods among all words, and short words
and those with inner periods count for more.  A period behind an abbreviation
ends a sentence only if the next word is capitalised there, yet written small
elsewhere and never capitalised within a sentence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledeworks.session import fresh_dir

# Letters and digits with inner apostrophes, hyphens and periods, and perhaps a period behind.
WORD = r"[\p{L}\p{N}](?:[\p{L}\p{N}'’-]|\.(?=[\p{L}\p{N}]))*+\.?"
# A capitalised word behind a word or comma on the same line, so within a sentence.
INNER_CAPITAL = r"(?<=[\p{L}\p{N},;] )\p{Lu}[\p{L}\p{N}'’-]*+"
# White space behind an end mark and closing quotes or brackets.
BREAK = r"(?<=[.!?…][\"'”’»)\]]{0,2})[ \t]++(?=[^ \t])"
LAST_WORD = r"([\p{L}\p{N}](?:[\p{L}\p{N}'’-]|\.(?=[\p{L}\p{N}]))*+)\.\z"
CAPITAL_FIRST = r"\A[\"'“‘«(\[]*+(\p{Lu}[\p{L}\p{N}'’-]*+)"


def word_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """For each word in small letters: n, dotted (times with a period behind),
    small (times in small letters) and inner (times capitalised within a
    sentence)."""
    one = lambda word, dotted, small, inner: F.struct(
        F.lower(word).alias("word"), dotted.cast("long").alias("dotted"), small.cast("long").alias("small"), inner.alias("inner"))
    no, zero = F.lit(False), F.lit(0).cast("long")
    words = F.transform(
        F.regexp_extract_all(text, F.lit(WORD), 0), lambda w: one(F.rtrim(w, F.lit(".")), w.endswith("."), w.rlike(r"\A\p{Ll}"), zero))
    capitals = F.transform(F.regexp_extract_all(text, F.lit(INNER_CAPITAL), 0), lambda w: one(w, no, no, F.lit(1).cast("long")))
    rows = texts.select(F.inline(F.concat(words, capitals)))
    sums = [F.sum(c).alias(c) for c in ("dotted", "small", "inner")]
    return rows.groupBy("word").agg(F.count(F.when(F.col("inner") == 0, 1)).alias("n"), *sums)


def abbreviations(counts: DataFrame, least_score: float = 0.3, dotted_share: float = 0.99) -> DataFrame:
    """Words that are abbreviations: word, score.  ``counts`` comes from
    ``word_counts``."""
    total = counts.agg(F.sum("n"), F.sum("dotted")).first()
    usual = min(max((total[1] or 0) / max(total[0] or 0, 1), 1e-9), 1 - 1e-9)
    n, dotted = F.col("n"), F.col("dotted")
    plain = n - dotted
    gain = lambda p: dotted * F.log(F.lit(p)) + plain * F.log(F.lit(1 - p))
    inner = F.length("word") - F.length(F.replace("word", F.lit("."), F.lit("")))
    letters = F.length("word") - inner
    score = 2 * (gain(dotted_share) - gain(usual)) * F.exp(-letters) * (inner + 1) * F.pow(letters, -plain)
    # Numbers before a period are mostly list marks or the end of a sentence.
    return counts.where((dotted > 0) & F.col("word").rlike(r"\p{L}")).select("word", score.alias("score")).where(F.col("score") >= least_score)


def _pieces(text: Column) -> Column:
    """The texts between possible sentence ends, each with whether its line
    goes on."""
    def of_line(line: Column) -> Column:
        parts = F.split(F.btrim(line, F.lit(" \t\r")), BREAK)
        return F.transform(parts, lambda p, i: F.struct(p.alias("piece"), (i < F.size(parts) - 1).alias("goes_on")))
    return F.filter(F.flatten(F.transform(F.split(text, "\n"), of_line)), lambda p: p["piece"] != "")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def split_sentences(texts: DataFrame, keys: tuple[str, ...] = ("id",), text: str = "text") -> DataFrame:
    """One row per sentence: ``keys``, n (from 1) and sentence.

    ``keys`` tell texts apart.  A line break always ends a sentence; null and
    blank texts have none.  Texts are read twice, so pass a stored table.  Their
    pieces and the counts of words are written to the shared folder, since each
    is used more than once and takes most of the time.  Only places behind an
    abbreviation are shuffled by word."""
    counts = _stored(word_counts(texts, text), "word-counts")
    cut = _stored(texts.select(*keys, _pieces(F.col(text)).alias("pieces")), "text-pieces")
    following = F.transform("pieces", lambda p, i: F.struct(
        i.alias("at"), p["goes_on"].alias("goes_on"), F.lower(F.regexp_extract(p["piece"], LAST_WORD, 1)).alias("word"),
        F.lower(F.regexp_extract(F.coalesce(F.get("pieces", i + 1)["piece"], F.lit("")), CAPITAL_FIRST, 1)).alias("next")))
    places = cut.select(*keys, F.inline(F.filter(following, lambda p: p["goes_on"] & (p["word"] != ""))))
    openers = counts.where("small > 0 and inner = 0").select(F.col("word").alias("next"))
    joined = places.join(abbreviations(counts), "word", "left_semi").join(openers, "next", "left_anti")
    inside = joined.groupBy(*keys).agg(F.collect_set("at").alias("inside"))
    whole = cut.join(inside, list(keys), "left").withColumn("inside", F.coalesce("inside", F.array().cast("array<int>")))
    ends = F.array_except(F.sequence(F.lit(0), F.size("pieces") - 1), "inside")
    rows = whole.where(F.size("pieces") > 0).select(*keys, "pieces", ends.alias("ends"))
    start = lambda k: F.when(k > 0, F.get("ends", k - 1) + 1).otherwise(0)
    sentence = lambda end, k: F.array_join(F.slice("pieces.piece", start(k) + 1, end - start(k) + 1), " ")
    return rows.select(*keys, F.posexplode(F.transform("ends", sentence)).alias("n", "sentence")).withColumn("n", F.col("n") + 1)
