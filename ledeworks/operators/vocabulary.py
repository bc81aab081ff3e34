"""Vocabulary over lemmatized pages: token rows, exact and approximate
counts, ranked and thresholded views.

Counting is a hash aggregation on the word with a partial count before the
shuffle, so even the most frequent words (``<NUMBER>``, common lemmas) reach
the exchange as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def corpus_tokens(lemmatized: DataFrame) -> DataFrame:
    """One row per token occurrence: id, section, 0-based pos, token.
    Titles are left out; empty arrays give no rows."""
    section = lambda name: F.struct(F.lit(name).alias("section"), F.col(name).alias("tokens"))
    both = lemmatized.select("id", F.inline(F.array(section("summary"), section("body"))))
    return both.select("id", "section", F.posexplode("tokens").alias("pos", "token")).select("id", "section", F.col("pos").cast("int").alias("pos"), "token")


def tokens_of(lemmatized: DataFrame) -> DataFrame:
    """Every summary and body token as a ``word`` column, in one scan."""
    return lemmatized.select(F.explode(F.concat("summary", "body")).alias("word"))


def vocabulary(lemmatized: DataFrame) -> DataFrame:
    """word, count: true occurrence counts over summaries and bodies."""
    return tokens_of(lemmatized).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def ranked(vocab: DataFrame) -> DataFrame:
    """Vocabulary ordered by count descending, then word by code point."""
    return vocab.orderBy(F.col("count").desc(), F.col("word").asc())


def top_k(vocab: DataFrame, k: int = 50000) -> DataFrame:
    """The k most frequent words with their 1-based rank.

    ``orderBy().limit(k)`` plans as a take-ordered: every partition keeps
    its own k best rows and only those reach the single final task, so the
    ranking window sees at most k rows."""
    order = [F.col("count").desc(), F.col("word").asc()]
    best = vocab.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count"
    )


def min_count(vocab: DataFrame, threshold: int = 5) -> DataFrame:
    return vocab.filter(F.col("count") >= threshold).select("word", "count")


def vocabulary_lines(vocab: DataFrame) -> DataFrame:
    """``word<TAB>count`` lines in file order."""
    return ranked(vocab).select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value"))


def approx_distinct(column_df: DataFrame, column: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct values."""
    return column_df.agg(F.approx_count_distinct(column, rsd).cast("double").alias("distinct"))


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary with ``capacity`` counters: each
    kept count under-counts its word by at most n_p / (capacity + 1).  A
    last row with a null word carries the partition's token count n_p."""

    def summarize(batches):
        import pandas as pd

        counts = pd.Series(dtype="int64")
        seen = 0

        def prune(table: pd.Series) -> pd.Series:
            cut = table.nlargest(capacity + 1).iloc[-1]
            return table[table > cut] - cut

        for batch in batches:
            seen += len(batch)
            found = batch["word"].value_counts()
            counts = found if counts.empty else counts.add(found, fill_value=0)
            if len(counts) > 2 * capacity:
                counts = prune(counts)
        if len(counts) > capacity:
            counts = prune(counts)
        words = list(counts.index) + [None]
        estimates = [int(c) for c in counts.to_numpy()] + [seen]
        yield pd.DataFrame({"word": words, "estimate": estimates})

    return summarize


def heavy_words(lemmatized: DataFrame, support: float = 0.001, error: float = 0.0002) -> DataFrame:
    """Words whose count is at least ``support`` of all N tokens, with
    estimated counts, in one pass over the tokens.

    Each partition reduces its tokens to a Misra-Gries summary of
    2/error + 1 counters (under-count at most error/2 of its tokens).
    Summaries are summed per word, which keeps the bound for all N, so an
    estimate lies in [true - (error/2) N, true].  Words whose estimate
    reaches (support - error/2) N are reported: every word with a count of
    at least support N is among them, no word below (support - error) N is,
    and there are at most 1/(support - error/2) of them.  The merged
    summaries (at most one summary per partition) are checkpointed so the
    total and the filter read them without a second pass over the
    tokens."""
    tokens = tokens_of(lemmatized)
    capacity = int(2 / error) + 1
    summaries = tokens.mapInPandas(_misra_gries(capacity), "word string, estimate long")
    merged = summaries.groupBy("word").agg(F.sum("estimate").alias("estimate")).checkpoint()
    total = merged.filter(F.col("word").isNull()).select("estimate").first()
    n = int(total[0]) if total and total[0] is not None else 0
    threshold = (support - error / 2) * n
    return merged.filter(F.col("word").isNotNull() & (F.col("estimate") >= F.lit(threshold))).select(
        "word", F.col("estimate").alias("count_estimate")
    )
