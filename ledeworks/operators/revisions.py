"""Choosing each page's current revision and the page-level rules that
precede text cleaning.

The current revision is a hash aggregation on page id with ``max_by`` keyed
on (revision timestamp, revision id).  Its partial aggregate runs before the
shuffle, so a page edited in a large share of all records (one hot page id)
reaches the exchange as one row per map task rather than as all its
revisions, and arrival order (file, landing time) plays no role.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledeworks.functions.text import has_heading_marker, lead_of, rest_of

# Title prefixes of project, template, file, draft and help pages.
META_TITLE_PREFIXES = ("wikipedia:", "template:", "file:", "draft:", "help:")
DISAMBIGUATION = "disambiguation"

CURRENT_COLUMNS = (
    "id", "title", "ns", "rev_id", "rev_ts", "is_redirect", "text", "dump_file", "byte_offset",
)


def revision_order() -> Column:
    """Newer revision first: later timestamp, then larger revision id."""
    return F.struct("rev_ts", "rev_id")


def latest_by_page(fields: DataFrame, columns=CURRENT_COLUMNS) -> DataFrame:
    """One row per page id: the record with the latest (rev_ts, rev_id)."""
    payload = [c for c in columns if c != "id"]
    best = F.max_by(F.struct(*payload), revision_order()).alias("best")
    return fields.groupBy("id").agg(best).select("id", *[F.col("best." + c).alias(c) for c in payload])


def current_revisions(fields: DataFrame) -> DataFrame:
    """Each page's current revision with the number of its distinct records.

    One aggregation: Spark plans the distinct count as a first aggregation
    on (id, file, offset), which drops repeated deliveries and spreads a hot
    page over all tasks, then a partial ``max_by`` per id before the final
    shuffle, so every record is parsed once and a hot page id reaches the
    last exchange as one row per task."""
    payload = [c for c in CURRENT_COLUMNS if c != "id"]
    agg = fields.groupBy("id").agg(
        F.max_by(F.struct(*payload), revision_order()).alias("best"),
        F.count_distinct("dump_file", "byte_offset").alias("n_records"),
    )
    return agg.select("id", *[F.col("best." + c).alias(c) for c in payload], "n_records")


def is_meta_title(title: Column) -> Column:
    lower = F.lower(title)
    cond = lower.contains(DISAMBIGUATION)
    for prefix in META_TITLE_PREFIXES:
        cond = cond | lower.startswith(prefix)
    return cond


def sectioned(pages: DataFrame, text: str = "text") -> DataFrame:
    """Pages whose text has a newline followed by ``==``."""
    return pages.filter(has_heading_marker(F.col(text)))


def not_meta(pages: DataFrame, title: str = "title") -> DataFrame:
    """Pages whose title is not a disambiguation, project, template, file,
    draft or help title.  Empty titles pass."""
    return pages.filter(~is_meta_title(F.col(title)))


def candidates(current: DataFrame) -> DataFrame:
    """Current revisions that can become articles before text cleaning:
    sectioned, with a non-empty title that is not a meta title."""
    return current.filter(
        has_heading_marker(F.col("text")) & (F.col("title") != "") & ~is_meta_title(F.col("title"))
    )


def split_lead(pages: DataFrame, text: str = "text") -> DataFrame:
    """Add ``lead`` (text before the first ``\\n==``) and ``rest`` (from that
    newline on); pages without the marker are dropped."""
    t = F.col(text)
    return sectioned(pages, text).withColumn("lead", lead_of(t)).withColumn("rest", rest_of(t))
