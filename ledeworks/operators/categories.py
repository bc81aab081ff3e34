"""Categories of a wiki and the articles below them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledeworks.functions.text import has_heading_marker
from ledeworks.operators.redirects import title_key
from ledeworks.operators.revisions import is_meta_title
from ledeworks.session import shared_dir

# [[Category:name]] or [[Category:name|sort key]].
CATEGORY_LINK = r"(?i)\[\[ *category *:([^\[\]\n|]*+)(?:\|[^\[\]\n]*+)?\]\]"
CATEGORY_TITLE = r"(?is)\A *category:(.*)\z"


def page_categories(current: DataFrame) -> DataFrame:
    """Current revisions (id, title, text) without their text: id, is_article,
    stands_for (the category that the page describes, '' if none) and
    categories (those it belongs to).  Names are in title comparison form."""
    title, text = F.col("title"), F.col("text")
    describes = title.rlike(CATEGORY_TITLE)
    article = has_heading_marker(text) & (title != "") & ~is_meta_title(title) & ~describes
    names = F.transform(F.regexp_extract_all(text, F.lit(CATEGORY_LINK), 1), title_key)
    return current.select(
        "id", article.alias("is_article"), title_key(F.regexp_extract(title, CATEGORY_TITLE, 1)).alias("stands_for"),
        F.array_remove(F.array_distinct(names), "").alias("categories"))


def reachable(edges: DataFrame) -> DataFrame:
    """All pairs (upper, lower) joined by a path of ``edges`` (upper, lower).

    Each round doubles the length of the paths known, and only pairs found in
    the last round are carried on; loops end by themselves."""
    shared_dir(edges.sparkSession)
    known = new = edges.select("upper", "lower").distinct().checkpoint()
    while not new.isEmpty():
        onward = known.select(F.col("upper").alias("lower"), F.col("lower").alias("end"))
        longer = new.join(onward, "lower").select("upper", F.col("end").alias("lower")).distinct()
        new = longer.join(known, ["upper", "lower"], "left_anti").checkpoint()
        known = known.union(new)
    return known


def category_totals(pages: DataFrame) -> DataFrame:
    """One row per category that a page belongs to or describes: category,
    direct (articles in it), articles (distinct articles in it or in a category
    below it) and subcategories (distinct other categories below it).

    ``pages`` comes from ``page_categories``.  Categories may contain each
    other; all in one loop have the same articles."""
    belongs = pages.select("id", "is_article", "stands_for", F.explode("categories").alias("category"))
    described = pages.where("stands_for <> ''").select(F.col("stands_for").alias("category"))
    below = reachable(belongs.where("stands_for <> ''").select(F.col("category").alias("upper"), F.col("stands_for").alias("lower")))
    members = belongs.where("is_article").select("category", "id")
    inherited = below.where("upper <> lower").join(members.withColumnRenamed("category", "lower"), "lower").select(F.col("upper").alias("category"), "id")
    # A page names a category once, so direct members need no distinct count.
    direct = members.groupBy("category").agg(F.count("*").alias("direct"))
    articles = members.union(inherited).groupBy("category").agg(F.count_distinct("id").alias("articles"))
    subcategories = below.where("upper <> lower").groupBy(F.col("upper").alias("category")).agg(F.count("*").alias("subcategories"))
    out = belongs.select("category").union(described).distinct()
    for counts in (direct, articles, subcategories):
        out = out.join(counts, "category", "left")
    return out.na.fill(0)
