"""Comparing states of a dump, and successive revisions of its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledeworks.functions.text import has_heading_marker
from ledeworks.operators import edits
from ledeworks.operators.revisions import is_meta_title, revision_order
from ledeworks.sources import records as rec
from ledeworks.sources.tables import raw_records, read_table


def mark_base_records(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add ``in_base``: whether a record's file is a full dump of articles by
    the manifest.  Files that it does not list are later ones."""
    full = manifest.where("kind = 'articles'").select(F.col("file_name").alias("dump_file")).distinct()
    return raw.join(full.withColumn("in_base", F.lit(True)), "dump_file", "left").withColumn("in_base", F.coalesce("in_base", F.lit(False)))


def compare_states(fields: DataFrame) -> DataFrame:
    """Articles that differ between the base records and all records: id,
    change, old_title, new_title, old_rev_id, new_rev_id.

    ``fields`` are parsed records with ``in_base``.  Texts are reduced to a
    digest and a flag first.  One aggregation then finds a page's current
    revision in both states, with a partial result for each task, so a page
    with very many revisions is no burden."""
    title = F.col("title")
    article = has_heading_marker(F.col("text")) & (title != "") & ~is_meta_title(title)
    light = fields.select("id", "in_base", "rev_ts", "rev_id", "title", F.sha2("text", 256).alias("digest"), article.alias("article"))
    page = F.struct("title", "rev_id", "digest", "article")
    states = light.groupBy("id").agg(
        F.max_by(page, F.when(F.col("in_base"), revision_order())).alias("old"), F.max_by(page, revision_order()).alias("new"))
    was, now = F.coalesce("old.article", F.lit(False)), F.coalesce("new.article", F.lit(False))
    change = (
        F.when(now & ~was, "added").when(was & ~now, "removed")
        .when(was & now & (F.col("old.title") != F.col("new.title")), "renamed")
        .when(was & now & (F.col("old.digest") != F.col("new.digest")), "edited"))
    side = lambda state, held, name: F.when(held, F.col(f"{state}.{name}")).alias(f"{state}_{name}")
    return states.select(
        "id", change.alias("change"), side("old", was, "title"), side("new", now, "title"), side("old", was, "rev_id"), side("new", now, "rev_id"),
    ).where("change is not null")


def dataset_changes(spark: SparkSession, base: str) -> DataFrame:
    """What the dump files after the full articles dump changed."""
    raw = mark_base_records(raw_records(spark, base), read_table(spark, base, "dump_files"))
    parsed = rec.parse_records(raw, keep=("in_base",)).where("bad_reason is null")
    return compare_states(parsed)


def revision_changes(spark: SparkSession, base: str) -> DataFrame:
    """The lines that each revision removed from and added to the page's
    revision before it."""
    return edits.revision_changes(rec.parse_records(raw_records(spark, base)).where("bad_reason is null"))
