"""Length statistics of pages and lemmatized pages.

Statistics are one aggregation over an unpivoted table (metric, value): a
partial aggregate per task and a tiny final one, with numeric results
instead of ``describe()``'s strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledeworks.functions.text import sentence_count

PAGE_LENGTH_METRICS = ("summaryLength", "summarySentenceCount", "bodyLength", "bodySentenceCount")
TOKEN_LENGTH_METRICS = ("processedSummaryLength", "processedBodyLength")


def page_lengths(pages: DataFrame) -> DataFrame:
    """Per page: code-point length and period-split sentence count of
    summary and body."""
    s, b = F.col("summary"), F.col("body")
    return pages.select(
        "id",
        F.length(s).cast("int").alias("summaryLength"),
        sentence_count(s).alias("summarySentenceCount"),
        F.length(b).cast("int").alias("bodyLength"),
        sentence_count(b).alias("bodySentenceCount"),
    )


def token_lengths(lemmatized: DataFrame) -> DataFrame:
    """Per page: number of summary and body tokens."""
    return lemmatized.select(
        "id",
        F.size("summary").cast("int").alias("processedSummaryLength"),
        F.size("body").cast("int").alias("processedBodyLength"),
    )


def _long_form(df: DataFrame, metrics) -> DataFrame:
    return df.unpivot("id", list(metrics), "metric", "value")


def describe(df: DataFrame, metrics) -> DataFrame:
    """metric, count, mean, stddev (sample), min, max for each metric."""
    return (
        _long_form(df, metrics)
        .groupBy("metric")
        .agg(
            F.count("value").alias("count"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("stddev"),
            F.min("value").cast("int").alias("min"),
            F.max("value").cast("int").alias("max"),
        )
    )


def approx_quantiles(
    df: DataFrame, metrics, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """metric, q, value: ``percentile_approx`` (relative rank error
    1/accuracy) of each metric at each quantile."""
    qs = [float(q) for q in quantiles]
    agg = _long_form(df, metrics).groupBy("metric").agg(
        F.percentile_approx("value", qs, accuracy).alias("values")
    )
    return agg.select(
        "metric",
        F.posexplode("values").alias("i", "value"),
    ).select(
        "metric",
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("int").alias("value"),
    )
