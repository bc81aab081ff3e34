"""The link graph of a wiki: resolved links and the standing of its articles.

All functions work on *light* pages: ids, titles and link targets, without
text.  They are made from the current revisions in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledeworks.functions.text import has_heading_marker, internal_links
from ledeworks.operators.redirects import ids_by_key, resolve_redirects, title_key
from ledeworks.operators.revisions import is_meta_title
from ledeworks.session import shared_dir


def light_pages(current: DataFrame) -> DataFrame:
    """Current revisions (id, title, text, is_redirect, redirect_title) without
    their text: id, title, is_redirect, redirect_title, is_article and links
    (targets as they stand; only articles have some)."""
    title, text = F.col("title"), F.col("text")
    is_article = has_heading_marker(text) & (title != "") & ~is_meta_title(title)
    flagged = current.select("id", "title", "is_redirect", "redirect_title", "text", is_article.alias("is_article"))
    links = F.when(F.col("is_article"), internal_links(text)).otherwise(F.array().cast("array<string>"))
    return flagged.select("id", "title", "is_redirect", "redirect_title", "is_article", links.alias("links"))


def article_links(pages: DataFrame) -> DataFrame:
    """Links between two different articles, redirects followed, each pair
    once: source, target.  ``pages`` are light pages."""
    links = pages.where("is_article").select(F.col("id").alias("source"), F.explode("links").alias("name"))
    named = links.select("source", title_key(F.col("name")).alias("key")).distinct().join(ids_by_key(pages), "key")
    moved = resolve_redirects(pages).select(F.col("id").alias("page_id"), "target_id", F.lit(True).alias("moved"))
    ends = named.join(moved, "page_id", "left").select("source", F.when(F.col("moved"), F.col("target_id")).otherwise(F.col("page_id")).alias("target"))
    articles = pages.where("is_article").select(F.col("id").alias("target"))
    return ends.where("source <> target").join(articles, "target", "left_semi").select("source", "target").distinct()


def rank_articles(articles: DataFrame, links: DataFrame, follow: float = 0.85, tolerance: float = 2e-5, most_rounds: int = 500) -> DataFrame:
    """Add rank, in_links and out_links to ``articles`` (with a unique id).

    A reader follows one of an article's links with the probability ``follow``
    and else opens any article; from an article without links, always any.  The
    rank is the share of time spent on an article.  Ranks are improved round by
    round until none changes by more than the share ``tolerance``.  What is
    left to change after that shrinks by ``follow`` in each round, so ranks are
    right within ``tolerance`` * ``follow`` / (1 - ``follow``), about 0.01%.

    ``links`` (source, target) stay where they are in all rounds; only sums for
    each target move."""
    spark = articles.sparkSession
    shared_dir(spark)
    links = links.checkpoint()
    outward = links.groupBy(F.col("source").alias("id")).agg(F.count("*").alias("out_links"))
    inward = links.groupBy(F.col("target").alias("id")).agg(F.count("*").alias("in_links"))
    zero = F.lit(0).cast("long")
    state = articles.select("id").join(outward, "id", "left").join(inward, "id", "left").select(
        "id", F.coalesce("in_links", zero).alias("in_links"), F.coalesce("out_links", zero).alias("out_links"))
    n = articles.count()
    state = state.withColumns({"rank": F.lit(1.0 / max(1, n)), "change": F.lit(1.0)}).checkpoint()
    placed = links.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "source").persist()
    try:
        for _ in range(most_rounds if n else 0):
            now = state.agg(F.max("change"), F.sum(F.when(F.col("out_links") == 0, F.col("rank")))).first()
            if now[0] <= tolerance:
                break
            shares = state.where("out_links > 0").select(F.col("id").alias("source"), (F.col("rank") / F.col("out_links")).alias("share"))
            sums = placed.join(shares, "source").groupBy(F.col("target").alias("id")).agg(F.sum("share").alias("share"))
            rank = F.lit((1 - follow + follow * (now[1] or 0.0)) / n) + follow * F.coalesce("share", F.lit(0.0))
            state = state.withColumnRenamed("rank", "old").join(sums, "id", "left").withColumn("rank", rank)
            state = state.select("id", "in_links", "out_links", "rank", (F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("change")).checkpoint()
    finally:
        placed.unpersist()
    return articles.join(state.select("id", "rank", "in_links", "out_links"), "id")
