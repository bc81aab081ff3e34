"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in function of the text, computed once in the row;
there are no user functions, joins or shuffles.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledeworks.llm.literals import bind
from ledeworks.sources.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"

# Frequent function words: English, German, French, Spanish; Italian, Portuguese, Dutch, Polish, Czech, Swedish, Danish and
# Norwegian, Finnish, Turkish, Romanian, Hungarian, Indonesian, Vietnamese; Russian, Ukrainian, Greek.
STOP_WORDS = (
    "the of and to in is that for on was with are "
    "der die das und ist von zu den ein eine nicht für "
    "le la les de et un une est que dans pour sur "
    "el los las y en es por con para del se una "
    "il di che non per sono os um uma não com do het een van niet dat "
    "nie na się jest je že och att det som og er til ja ei että oli "
    "ve bir bu için și în nu cu az és hogy nem yang dan ini itu và của là có không "
    "и в не на что с как это і що та και το να του της"
).split()

# Rule, measure, least and most allowed value (None: no limit).
THRESHOLDS = [
    ("mean word length", "word_chars / n_words", 2.0, 18.0),
    ("symbols per word", "n_symbols / n_words", None, 0.3),
    # Words in scripts without letter case need no stop words among them: the list has none of theirs.
    ("share of stop words", "(n_stop_words + n_caseless_words) / n_words", 0.02, None),
    ("share of repeated lines", "n_dup_lines / n_lines", None, 0.5),
    ("share of lines with an ellipsis", "n_ellipsis_lines / n_lines", None, 0.5),
    ("share of words without a letter", "1 - n_letter_words / n_words", None, 0.5),
    ("share of shouted words", "n_upper_words / n_words", None, 0.5),
]


def _repeated_words(words: Column, window: int) -> Column:
    """Words inside windows of successive words that occur twice or more."""

    def covered(marked: Column) -> Column:
        """Sorted (window, place) pairs; neighbours tell which repeat."""
        same = lambda j, i: F.coalesce(F.get(marked, j)["h"] == F.get(marked, i)["h"], F.lit(False))
        places = F.array_sort(F.transform(
            F.filter(F.transform(marked, lambda m, i: F.struct(m["i"].alias("i"), (same(i, i - 1) | same(i, i + 1)).alias("twice"))), lambda m: m["twice"]),
            lambda m: m["i"]))
        return bind(places, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(p, i + 1) - at, F.lit(window)))), F.lit(0), lambda a, b: a + b))

    def count(hashes: Column) -> Column:
        marked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bind(marked, covered))

    starts = F.sequence(F.lit(1), F.size(words) - window + 1)
    return F.when(F.size(words) <= window, 0).otherwise(
        bind(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, window))), count))


def measures(text: Column, window: int = 8) -> Column:
    """A struct of all counts that rules may use."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    total = lambda n: n.cast("long")

    def counts(w: Column) -> Column:
        joined = F.array_join(w, " ")
        return F.struct(
            total(F.size(w)).alias("n_words"),
            total(F.length(joined) - F.greatest(F.size(w) - 1, F.lit(0))).alias("word_chars"),
            total(F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))).alias("n_symbols"),
            total(_repeated_words(w, window)).alias("n_repeat_words"),
            total(F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS)))).alias("n_stop_words"),
            total(F.size(F.filter(w, lambda x: (F.upper(x) != F.lower(x)) | x.rlike(r"\p{L}")))).alias("n_letter_words"),
            total(F.size(F.filter(w, lambda x: (F.upper(x) == F.lower(x)) & x.rlike(r"\p{L}")))).alias("n_caseless_words"),
            total(F.size(F.filter(w, lambda x: (F.length(x) > 1) & (F.upper(x) == x) & (F.lower(x) != x)))).alias("n_upper_words"),
        )

    def line_counts(ls: Column) -> Column:
        return F.struct(
            total(F.size(ls)).alias("n_lines"),
            total(F.size(ls) - F.size(F.array_distinct(ls))).alias("n_dup_lines"),
            total(F.size(F.filter(ls, lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…")))).alias("n_ellipsis_lines"),
        )

    both = F.struct(bind(words, counts).alias("w"), bind(lines, line_counts).alias("l"))
    return bind(both, lambda b: F.struct(
        *(b["w"][c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_repeat_words", "n_stop_words", "n_letter_words", "n_caseless_words", "n_upper_words")),
        *(b["l"][c].alias(c) for c in ("n_lines", "n_dup_lines", "n_ellipsis_lines"))))


def failed_rules(into: str, thresholds: list[tuple] = THRESHOLDS) -> Column:
    """Names of the rules that the measures in column ``into`` break.  A
    ratio without a divisor breaks none."""
    broken = []
    for name, ratio, least, most in thresholds:
        value = F.expr(re.sub(r"([a-z]\w+)", rf"`{into}`.\1", re.sub(r"/ (\w+)", r"/ NULLIF(\1, 0)", ratio)))
        out = F.lit(False)
        if least is not None:
            out = out | (value < least)
        if most is not None:
            out = out | (value > most)
        broken.append(F.when(out, F.lit(name)))
    return F.array_compact(F.array(*broken))


def rate_quality(docs: DataFrame, text_column: str = "text", thresholds: list[tuple] = THRESHOLDS, into: str = "quality") -> DataFrame:
    """``docs`` with the struct column ``into`` of measures and an array
    column ``<into>_failed`` of the rules that the text breaks.

    Words are runs without white space, lines those with a word.  Null and
    empty texts have zero counts and break no rule of the table."""
    return docs.withColumn(into, measures(F.col(text_column))).withColumn(f"{into}_failed", failed_rules(into, thresholds))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures of each document and whether it is kept: it needs 20
    words, at most 30 % of them in repeated passages, and no broken rule."""
    rated = rate_quality(read_table(spark, base, "documents").select("doc_id", "text"))
    failed = F.expr("quality.n_words < 20 or 100 * quality.n_repeat_words > 30 * quality.n_words")
    return rated.select(
        "doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines", "quality.n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.size("quality_failed") == 0)).alias("kept"), F.col("quality_failed").alias("broken_rules"))
