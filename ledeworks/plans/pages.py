"""Table-level jobs over the raw dump records: parsing, revisions, page
rules, text cleaning steps and page-level reports.

Every function takes a session and the folder holding the input tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledeworks.functions import markup
from ledeworks.functions.text import internal_links as link_targets
from ledeworks.operators import pages as page_ops
from ledeworks.operators import revisions as rev_ops
from ledeworks.operators.sentences import split_sentences
from ledeworks.session import fresh_dir
from ledeworks.sources import records as rec
from ledeworks.sources.tables import raw_records


# Reference SQL (DuckDB) for the record-level jobs, over a view page_xml.
NULL_RECORD_FILTER_SQL = """
SELECT dump_file, byte_offset, landed_at, value FROM page_xml WHERE value IS NOT NULL
"""

RECORD_DEDUP_SQL = """
SELECT dump_file, byte_offset, any_value(landed_at) AS landed_at, any_value(value) AS value
FROM page_xml GROUP BY dump_file, byte_offset
"""


def _parsed(spark: SparkSession, base: str, keep_value: bool = False) -> DataFrame:
    return rec.parse_records(raw_records(spark, base), keep_value=keep_value)


def _fields(spark: SparkSession, base: str) -> DataFrame:
    return rec.page_fields(_parsed(spark, base))


def _current(spark: SparkSession, base: str) -> DataFrame:
    return rev_ops.current_revisions(_fields(spark, base))


def _latest(spark: SparkSession, base: str, columns=("id", "title", "text")) -> DataFrame:
    """Current revision of each page without record counts (one shuffle)."""
    return rev_ops.latest_by_page(_fields(spark, base), columns)


def null_record_filter(spark: SparkSession, base: str) -> DataFrame:
    return rec.drop_null_records(raw_records(spark, base))


def record_dedup(spark: SparkSession, base: str) -> DataFrame:
    return rec.dedup_records(raw_records(spark, base))


def page_fields(spark: SparkSession, base: str) -> DataFrame:
    return rec.page_fields(rec.parse_records(rec.dedup_records(raw_records(spark, base))))


def bad_records(spark: SparkSession, base: str) -> DataFrame:
    """Write the records that cannot be parsed to a quarantine folder, print
    their count per reason, and return them as read back."""
    path = fresh_dir(spark, "quarantine")
    counts = rec.write_quarantine(raw_records(spark, base), path)
    print("Records quarantined: " + ", ".join(f"{reason} {n}" for reason, n in counts.items()))
    return spark.read.parquet(path)


def current_revisions(spark: SparkSession, base: str) -> DataFrame:
    return _current(spark, base)


def sectioned_page_filter(spark: SparkSession, base: str) -> DataFrame:
    return rev_ops.sectioned(_latest(spark, base)).select("id", "title", "text")


def meta_article_filter(spark: SparkSession, base: str) -> DataFrame:
    return rev_ops.not_meta(_latest(spark, base, ("id", "title"))).select("id", "title")


def _split(spark: SparkSession, base: str) -> DataFrame:
    return rev_ops.split_lead(_latest(spark, base))


def lead_body_split(spark: SparkSession, base: str) -> DataFrame:
    return _split(spark, base).select("id", "lead", "rest")


def footer_removal(spark: SparkSession, base: str) -> DataFrame:
    return _split(spark, base).select("id", markup.cut_footer(F.col("rest")).alias("body"))


def _both(spark: SparkSession, base: str, fn) -> DataFrame:
    return _split(spark, base).select(
        "id", fn(F.col("lead")).alias("lead"), fn(F.col("rest")).alias("rest")
    )


def template_strip(spark: SparkSession, base: str) -> DataFrame:
    return _both(spark, base, markup.strip_templates)


def table_strip(spark: SparkSession, base: str) -> DataFrame:
    return _both(spark, base, markup.strip_tables)


def ref_strip(spark: SparkSession, base: str) -> DataFrame:
    return _both(spark, base, markup.strip_refs)


def link_flatten(spark: SparkSession, base: str) -> DataFrame:
    return _both(spark, base, markup.flatten_links)


def format_strip(spark: SparkSession, base: str) -> DataFrame:
    return _both(spark, base, markup.strip_format)


def markup_clean(spark: SparkSession, base: str) -> DataFrame:
    """Plain text of each sectioned page's lead and footer-cut rest."""
    split = _split(spark, base)
    return split.select(
        "id",
        markup.clean_markup(F.col("lead")).alias("lead"),
        markup.clean_markup(markup.cut_footer(F.col("rest"))).alias("rest"),
    )


def entity_decode(spark: SparkSession, base: str) -> DataFrame:
    return _latest(spark, base).select("id", markup.decode_entities(F.col("text")).alias("text"))


def internal_links(spark: SparkSession, base: str) -> DataFrame:
    return _latest(spark, base).select("id", link_targets(F.col("text")).alias("internalLinks"))


def pages(spark: SparkSession, base: str, options: page_ops.PageOptions = page_ops.PageOptions()):
    """The article table built from all records in the folder."""
    return page_ops.build_pages(_latest(spark, base), options)


def article_count(spark: SparkSession, base: str) -> DataFrame:
    return pages(spark, base).agg(F.count(F.lit(1)).alias("articles"))


def candidate_links(spark: SparkSession, base: str) -> DataFrame:
    """Candidate articles (before cleaning) and their link targets."""
    cands = rev_ops.candidates(_latest(spark, base))
    return cands.select("id", "title", link_targets(F.col("text")).alias("internalLinks"))


def sentence_boundaries(spark: SparkSession, base: str) -> DataFrame:
    """The sentences of each article's summary and body: id, section, n,
    sentence.  The cleaned texts are written to the shared folder once."""
    path = fresh_dir(spark, "page-texts")
    part = lambda name: F.struct(F.lit(name).alias("section"), F.col(name).alias("text"))
    pages(spark, base).select("id", F.inline(F.array(part("summary"), part("body")))).write.parquet(path)
    return split_sentences(spark.read.parquet(path), ("id", "section"))
