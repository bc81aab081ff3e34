"""Jobs on the link graph of a folder's page records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledeworks.operators import categories
from ledeworks.operators import links as link_ops
from ledeworks.operators import revisions as rev_ops
from ledeworks.operators.redirects import resolve_redirects
from ledeworks.session import shared_dir
from ledeworks.sources import records as rec
from ledeworks.sources.tables import raw_records


def _light_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every current page without its text, kept in the shared folder: the
    records are parsed once, however often the pages are read."""
    shared_dir(spark)
    parsed = rec.parse_records(raw_records(spark, base)).where("bad_reason is null")
    current = rev_ops.latest_by_page(parsed, ("id", "title", "is_redirect", "redirect_title", "text"))
    return link_ops.light_pages(current).checkpoint()


def redirect_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Where each redirect page finally leads: id, title, target_id,
    target_title, hops (null if it leads nowhere or in a circle)."""
    return resolve_redirects(_light_pages(spark, base))


def article_rank(spark: SparkSession, base: str) -> DataFrame:
    """Articles by their standing in the link graph: id, title, rank,
    in_links, out_links."""
    pages = _light_pages(spark, base)
    articles = pages.where("is_article").select("id", "title")
    return link_ops.rank_articles(articles, link_ops.article_links(pages))


def category_totals(spark: SparkSession, base: str) -> DataFrame:
    """Articles in each category and those below it: category, direct,
    articles, subcategories."""
    shared_dir(spark)
    parsed = rec.parse_records(raw_records(spark, base)).where("bad_reason is null")
    return categories.category_totals(categories.page_categories(rev_ops.latest_by_page(parsed, ("id", "title", "text"))).checkpoint())
