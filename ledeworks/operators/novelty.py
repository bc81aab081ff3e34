"""How much of a summary's wording its body does not have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledeworks.functions.text import normalize, tokenize


def ngrams(tokens: Column, n: int) -> Column:
    """Distinct runs of ``n`` successive tokens, joined by spaces (which tokens
    never hold)."""
    starts = F.when(F.size(tokens) >= n, F.sequence(F.lit(1), F.size(tokens) - (n - 1))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, F.lit(n)), " ")) if n > 1 else tokens)


def summary_novelty(pages: DataFrame, longest: int = 4) -> DataFrame:
    """For each page and n up to ``longest``: id, n, ngrams (distinct runs of n
    words in the summary), novel (those that the body does not have) and
    novelty, their share, null for a summary of fewer words.

    ``pages`` has id, summary and body; null texts are empty.  A page's texts
    never leave its task."""
    tokens = lambda name: tokenize(normalize(F.coalesce(F.col(name), F.lit("")))).alias(name)
    split = pages.select("id", tokens("summary"), tokens("body"))
    wide = split.select("id", *[
        F.struct(
            F.size(ngrams(F.col("summary"), n)).cast("long").alias("ngrams"),
            F.size(F.array_except(ngrams(F.col("summary"), n), ngrams(F.col("body"), n))).cast("long").alias("novel"),
        ).alias(f"n{n}") for n in range(1, longest + 1)])
    rows = F.array(*[F.struct(F.lit(n).alias("n"), F.col(f"n{n}.ngrams").alias("ngrams"), F.col(f"n{n}.novel").alias("novel")) for n in range(1, longest + 1)])
    return wide.select("id", F.inline(rows)).withColumn("novelty", F.when(F.col("ngrams") > 0, F.col("novel") / F.col("ngrams")))
