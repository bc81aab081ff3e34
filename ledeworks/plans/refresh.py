"""Keeping a page table current with adds-changes dump files.

The refresh state holds, for every page id seen so far, the key of its
current revision (rev_ts, rev_id) and its page row, or no row when that
revision fails a page rule.  Keeping the key also for failing pages means an
older change can never resurrect a page.

All change records are merged in one step: the newest revision wins, so
their files may come in any order and be of any kind.  Their current revision
per id is found with the same partial ``max_by`` aggregation as the full
build and joined to the state by id; only ids whose change is newer are
cleaned again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledeworks import session as ss
from ledeworks.operators import pages as page_ops
from ledeworks.operators import revisions as rev_ops
from ledeworks.sources import records as rec
from ledeworks.sources.tables import raw_records, read_table

STATE_COLUMNS = ("id", "rev_ts", "rev_id", "page")


def _latest(fields: DataFrame) -> DataFrame:
    return rev_ops.latest_by_page(fields, ("id", "rev_ts", "rev_id", "title", "text"))


def _with_pages(latest: DataFrame, options: page_ops.PageOptions) -> DataFrame:
    """State rows (id, rev key, page struct or null) for current revisions."""
    return page_ops.page_struct(latest, options).select(*STATE_COLUMNS)


def base_state(fields: DataFrame, options=page_ops.PageOptions()) -> DataFrame:
    return _with_pages(_latest(fields), options)


def merge_changes(state: DataFrame, change_fields: DataFrame, options=page_ops.PageOptions()) -> DataFrame:
    """Apply one batch of change records to the state: newest revision
    wins, pages that stop qualifying lose their row, others stay as they
    are.  The state is read once: every merged row comes from one
    projection of the full outer join, and only rows with a newer change
    are cleaned."""
    changes = _latest(change_fields)
    newer = F.col("c.id").isNotNull() & (
        F.col("s.id").isNull()
        | (F.struct(F.col("c.rev_ts"), F.col("c.rev_id")) > F.struct(F.col("s.rev_ts"), F.col("s.rev_id")))
    )
    joined = state.alias("s").join(changes.alias("c"), F.col("s.id") == F.col("c.id"), "full").select(
        F.coalesce(F.col("s.id"), F.col("c.id")).alias("id"),
        newer.alias("_newer"),
        F.when(newer, F.col("c.rev_ts")).otherwise(F.col("s.rev_ts")).alias("rev_ts"),
        F.when(newer, F.col("c.rev_id")).otherwise(F.col("s.rev_id")).alias("rev_id"),
        F.col("s.page").alias("_old_page"),
        F.when(newer, F.col("c.title")).alias("title"),
        F.when(newer, F.col("c.text")).alias("text"),
    )
    rebuilt = page_ops.page_struct(joined, options, name="_new_page")
    return rebuilt.select(
        "id", "rev_ts", "rev_id",
        F.when(F.col("_newer"), F.col("_new_page")).otherwise(F.col("_old_page")).alias("page"),
    )


def pages_of(state: DataFrame) -> DataFrame:
    return state.filter(F.col("page").isNotNull()).select(
        "id", *[F.col("page." + c).alias(c) for c in page_ops.PAGE_COLUMNS if c != "id"]
    )


def refresh_from_manifest(spark: SparkSession, raw: DataFrame, manifest: DataFrame,
                          options=page_ops.PageOptions()) -> DataFrame:
    """Build from the 'articles' files, then merge the records of all other
    files, listed or not.  Returns the page table.

    The manifest is joined before parsing, so each record is parsed once.  The
    base state is written to the shared folder in between."""
    ss.shared_dir(spark)
    raw = rec.drop_null_records(raw)
    articles = manifest.filter(F.col("kind") == "articles").select(F.col("file_name").alias("dump_file")).distinct()
    fields = lambda rows: rec.page_fields(rec.parse_records(rows))
    state = base_state(fields(raw.join(articles, "dump_file", "left_semi")), options).checkpoint()
    return pages_of(merge_changes(state, fields(raw.join(articles, "dump_file", "left_anti")), options))


def pages_refresh(spark: SparkSession, base: str) -> DataFrame:
    return refresh_from_manifest(spark, raw_records(spark, base), read_table(spark, base, "dump_files"))
