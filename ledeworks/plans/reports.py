"""Reports over the raw records and candidate pages: the rule-by-rule
filter report, the per-file landing audit, revision checksum validation,
and link statistics.

The report aggregations work on light columns only (keys, flags, ids): the
page text is reduced to a flag before any shuffle.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledeworks.functions.text import has_heading_marker
from ledeworks.functions.text import internal_links as link_targets
from ledeworks.operators import revisions as rev_ops
from ledeworks.operators.redirects import title_key
from ledeworks.plans.pages import candidate_links
from ledeworks.sources import records as rec
from ledeworks.sources.tables import raw_records, read_table

FILTER_REASONS = (
    "repeated_row", "null_value", "unparseable", "superseded", "no_section", "empty_title",
    "meta_title", "candidate",
)


def _light_records(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct record with the flags the reports need."""
    parsed = rec.parse_records(raw_records(spark, base), keep_value=True)
    flags = parsed.select(
        "dump_file",
        "byte_offset",
        "bad_reason",
        "id",
        "rev_ts",
        "rev_id",
        has_heading_marker(F.col("text")).alias("sectioned"),
        (F.col("title") == "").alias("empty_title"),
        rev_ops.is_meta_title(F.col("title")).alias("meta_title"),
        (F.col("value").isNotNull() & ~F.col("value").endswith("</page>")).alias("truncated"),
    )
    keep = [c for c in flags.columns if c not in ("dump_file", "byte_offset")]
    return flags.groupBy("dump_file", "byte_offset").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in keep]
    )


def filter_report(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows removed at each rule, in rule order; counts sum to the raw
    row count."""
    records = _light_records(spark, base)
    bad = F.col("bad_reason")
    per_record = records.agg(
        F.sum(F.col("copies") - 1).alias("repeated_row"),
        F.count(F.when(bad == rec.BAD_NULL, 1)).alias("null_value"),
        F.count(F.when(bad.isNotNull() & (bad != rec.BAD_NULL), 1)).alias("unparseable"),
        F.count(F.when(bad.isNull(), 1)).alias("parsed"),
    )
    good = records.filter(bad.isNull())
    current = rev_ops.latest_by_page(good, ("id", "sectioned", "empty_title", "meta_title"))
    per_page = current.agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(~F.col("sectioned"), 1)).alias("no_section"),
        F.count(F.when(F.col("sectioned") & F.col("empty_title"), 1)).alias("empty_title"),
        F.count(F.when(F.col("sectioned") & ~F.col("empty_title") & F.col("meta_title"), 1))
        .alias("meta_title"),
        F.count(F.when(F.col("sectioned") & ~F.col("empty_title") & ~F.col("meta_title"), 1))
        .alias("candidate"),
    )
    # Two one-row aggregates side by side: a union and a sum, no join.
    both = per_record.unionByName(per_page, allowMissingColumns=True).agg(
        *[F.sum(c).alias(c) for c in per_record.columns + per_page.columns]
    )
    wide = both.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("repeated_row", "null_value", "unparseable")],
        (F.col("parsed") - F.col("pages")).cast("bigint").alias("superseded"),
        *[F.col(c).cast("bigint").alias(c) for c in ("no_section", "empty_title", "meta_title", "candidate")],
    )
    return wide.unpivot([], list(FILTER_REASONS), "reason", "records")


def dump_file_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per dump file: manifest status, rows, distinct records, repeats,
    unparseable and truncated records, and whether it is listed and
    landed."""
    records = _light_records(spark, base)
    per_file = records.groupBy("dump_file").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("bad_reason").isNotNull(), 1)).alias("bad_records"),
        F.count(F.when(F.col("truncated"), 1)).alias("truncated"),
    )
    manifest = read_table(spark, base, "dump_files").select(
        F.col("file_name").alias("dump_file"), "status", F.lit(True).alias("listed")
    )
    joined = manifest.join(per_file.withColumn("landed", F.lit(True)), "dump_file", "full")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        F.col("dump_file").alias("file_name"),
        "status",
        F.coalesce(F.col("rows").cast("bigint"), zero).alias("rows"),
        F.coalesce(F.col("records").cast("bigint"), zero).alias("records"),
        F.coalesce((F.col("rows") - F.col("records")).cast("bigint"), zero).alias("repeated_rows"),
        F.coalesce(F.col("bad_records").cast("bigint"), zero).alias("bad_records"),
        F.coalesce(F.col("truncated").cast("bigint"), zero).alias("truncated"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("landed", F.lit(False)).alias("landed"),
    )


_BASE36 = "0123456789abcdefghijklmnopqrstuvwxyz"


@F.pandas_udf(T.StringType())
def hex_to_base36(hex_digests: pd.Series) -> pd.Series:
    """A hexadecimal digest written in base 36, left-padded to 31 digits."""

    def one(h):
        if h is None:
            return None
        n = int(h, 16)
        out = []
        while n:
            n, r = divmod(n, 36)
            out.append(_BASE36[r])
        return "".join(reversed(out)).rjust(31, "0")

    return hex_digests.map(one)


def revision_checksum_check(spark: SparkSession, base: str) -> DataFrame:
    """Records whose recorded sha1 (base 36 SHA-1 of the UTF-8 text) or
    byte count disagrees with their text; deleted texts are skipped."""
    parsed = rec.parse_records(rec.dedup_records(raw_records(spark, base)))
    rows = parsed.filter(F.col("bad_reason").isNull() & ~F.col("text_deleted"))
    checked = rows.select(
        "dump_file", "byte_offset", "id", "rev_id", "sha1",
        hex_to_base36(F.sha1(F.encode("text", "UTF-8"))).alias("expected"),
        F.coalesce(F.col("text_bytes") == F.octet_length("text"), F.lit(False)).alias("bytes_ok"),
    )
    return checked.filter(~F.col("sha1").eqNullSafe(F.col("expected")) | ~F.col("bytes_ok"))


def link_in_counts(spark: SparkSession, base: str) -> DataFrame:
    """For each link target, the number of candidate pages linking to it.
    Link arrays are already distinct per page, and the count is partially
    aggregated before the shuffle, so a popular target is no hot spot."""
    links = candidate_links(spark, base).select(F.explode("internalLinks").alias("target"))
    return links.groupBy("target").agg(F.count(F.lit(1)).alias("pages"))


def link_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Each (candidate id, link target) with the smallest page id whose
    title has the same key form, or null.

    One generator turns every current revision into a title row and, for a
    candidate, one row per link target; both sides of the join read it, so
    the records are parsed once (the shared exchange is reused).  Titles
    are reduced to one row per key before the join; a very popular target
    only makes one probe-side partition larger, which adaptive execution
    splits."""
    latest = rev_ops.latest_by_page(
        rec.page_fields(rec.parse_records(raw_records(spark, base))), ("id", "title", "text")
    )
    is_candidate = (
        has_heading_marker(F.col("text")) & (F.col("title") != "") & ~rev_ops.is_meta_title(F.col("title"))
    )
    entry = "struct<key:string,target:string,is_title:boolean>"
    title_row = F.struct(title_key(F.col("title")).alias("key"), F.lit(None).cast("string").alias("target"),
                         F.lit(True).alias("is_title"))
    link_rows = F.transform(
        F.when(is_candidate, link_targets(F.col("text"))).otherwise(F.array().cast("array<string>")),
        lambda t: F.struct(title_key(t).alias("key"), t.alias("target"), F.lit(False).alias("is_title")),
    )
    rows = latest.select("id", F.inline(F.concat(F.array(title_row).cast(f"array<{entry}>"), link_rows)))
    by_key = rows.filter("is_title").groupBy("key").agg(F.min("id").alias("resolved_id"))
    links = rows.filter(~F.col("is_title")).select("id", "target", "key")
    return links.join(by_key, "key", "left").select("id", "target", "resolved_id")


def approx_link_target_count(spark: SparkSession, base: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct link targets."""
    links = candidate_links(spark, base).select(F.explode("internalLinks").alias("target"))
    return links.agg(F.approx_count_distinct("target", rsd).cast("double").alias("distinct_targets"))


def namespace_keys(namespaces: DataFrame) -> DataFrame:
    """(key, ns_id): every local and canonical namespace name, lower-cased,
    underscores as spaces.  The namespace table is a small fixed list, so
    the join below is planned as a broadcast by its size."""
    def key(c):
        return F.lower(F.btrim(F.replace(c, F.lit("_"), F.lit(" ")), F.lit(" ")))

    names = namespaces.select(key(F.col("name")).alias("key"), "ns_id")
    canon = namespaces.select(key(F.col("canonical")).alias("key"), "ns_id")
    return names.unionByName(canon).filter(F.col("key") != "").distinct()


def namespace_check(spark: SparkSession, base: str) -> DataFrame:
    """Current revisions whose title prefix names another namespace than
    their ns element: id, title, ns (recorded), title_ns (implied by the
    prefix before the first ':'; 0 when the prefix names none)."""
    current = rev_ops.latest_by_page(
        rec.page_fields(rec.parse_records(raw_records(spark, base))), ("id", "title", "ns")
    )
    prefix = F.lower(F.btrim(F.replace(F.regexp_extract("title", "^([^:]*):", 1), F.lit("_"), F.lit(" ")), F.lit(" ")))
    keyed = current.withColumn("key", prefix)
    joined = keyed.join(namespace_keys(read_table(spark, base, "namespaces")), "key", "left")
    out = joined.select("id", "title", "ns", F.coalesce("ns_id", F.lit(0)).alias("title_ns"))
    return out.filter(~F.col("ns").eqNullSafe(F.col("title_ns")))
