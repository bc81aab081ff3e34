"""Candidate pages to the article table: lead section as summary, cleaned
body, internal links.

Everything here is narrow (no shuffle): cleaning is a chain of JVM string
expressions on each row.  The cleaned summary is computed in its own
projection and filtered afterwards; the entity decoder is nondeterministic to
Catalyst, which keeps the filter from being pushed below it and the cleaning
chain from being evaluated twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledeworks.functions.markup import DEFAULT_DEPTH, FOOTER_HEADINGS, clean_markup, cut_footer
from ledeworks.functions.text import (
    filter_body_lines, has_heading_marker, internal_links, lead_of, replace_newlines, rest_of,
)
from ledeworks.operators.revisions import candidates, is_meta_title, split_lead

PAGE_COLUMNS = ("id", "title", "summary", "body", "internalLinks")


@dataclass(frozen=True)
class PageOptions:
    """How pages are built.

    keep_body: clean the body; when false every body is ''.
    newline_replacement: literal replacement for each newline of summary and
        body, or None to keep newlines.
    depth: nesting depth for templates, tables and links.
    footer_headings: level-2 section names where the body ends.
    """

    keep_body: bool = True
    newline_replacement: str | None = None
    depth: int = DEFAULT_DEPTH
    footer_headings: tuple[str, ...] = FOOTER_HEADINGS


def clean_page_text(split: DataFrame, options: PageOptions = PageOptions(), keep=("id", "title")) -> DataFrame:
    """Lead and rest (``split_lead`` output) to ``summary`` and ``body``;
    the ``keep`` columns pass through."""
    summary = clean_markup(F.col("lead"), options.depth)
    if options.keep_body:
        body = filter_body_lines(
            clean_markup(cut_footer(F.col("rest"), options.footer_headings), options.depth)
        )
    else:
        body = F.lit("")
    if options.newline_replacement is not None:
        summary = replace_newlines(summary, options.newline_replacement)
        body = replace_newlines(body, options.newline_replacement)
    return split.select(
        *keep,
        summary.alias("summary"),
        body.alias("body"),
        internal_links(F.col("text")).alias("internalLinks"),
    )


def page_struct(df: DataFrame, options: PageOptions = PageOptions(), name: str = "page") -> DataFrame:
    """Add ``name``: the page row (title, summary, body, internalLinks) that
    a current revision (title, text) gives, or null when it fails a page
    rule.  Rows are not dropped; rows that fail the title and section rules
    (or have a null text) are cleaned as empty strings, which costs
    nothing."""
    t, title = F.col("text"), F.col("title")
    passes = F.coalesce(has_heading_marker(t) & (title != "") & ~is_meta_title(title), F.lit(False))
    split = df.withColumn("_passes", passes).select(
        *df.columns, "_passes",
        F.when(F.col("_passes"), lead_of(t)).otherwise(F.lit("")).alias("lead"),
        F.when(F.col("_passes"), rest_of(t)).otherwise(F.lit("")).alias("rest"),
    )
    cleaned = clean_page_text(split, options, keep=[*df.columns, "_passes"])
    page = F.struct("title", "summary", "body", "internalLinks")
    return cleaned.withColumn(
        name, F.when(F.col("_passes") & (F.col("summary") != ""), page)
    ).drop("summary", "body", "internalLinks", "_passes")


def build_pages(current: DataFrame, options: PageOptions = PageOptions()) -> DataFrame:
    """Current revisions (id, title, text) to the article table.

    Keeps sectioned pages with a non-empty, non-meta title whose cleaned
    summary is not empty."""
    split = split_lead(candidates(current.select("id", "title", "text")))
    pages = clean_page_text(split, options)
    return pages.filter(F.col("summary") != "").select(*PAGE_COLUMNS)


def drop_empty_pages(pages: DataFrame) -> DataFrame:
    """Pages with a non-empty title and a non-empty summary; an empty body
    is fine."""
    return pages.filter((F.col("title") != "") & (F.col("summary") != ""))
