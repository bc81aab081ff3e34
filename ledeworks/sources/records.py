"""Raw page records to typed page fields, with a quarantine for bad ones.

``from_xml`` parses each record in the JVM in permissive mode: a record that
is not well formed (mismatched tags, cut off) lands in ``_corrupt_record``
instead of failing the task, and every other problem (a page id that is not
an integer, a missing required element) is found with column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

RECORD_SCHEMA = (
    "title string, ns string, id string, redirect struct<_title:string>, "
    "revision struct<id:string, parentid:string, timestamp:string, "
    "text:struct<_VALUE:string, _bytes:string, _deleted:string>, sha1:string>, "
    "_corrupt_record string"
)
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

INTEGER_TEXT = "\\A[+-]?[0-9]+\\z"

PAGE_FIELD_COLUMNS = (
    "dump_file", "byte_offset", "id", "title", "ns", "rev_id", "parent_id", "rev_ts",
    "is_redirect", "text",
)

BAD_NULL = "null"
BAD_ID = "bad_id"
BAD_MALFORMED = "malformed"


def drop_null_records(raw: DataFrame) -> DataFrame:
    """Raw rows whose value is not null; copies are kept."""
    return raw.filter(F.col("value").isNotNull())


def dedup_records(raw: DataFrame) -> DataFrame:
    """One row per (dump_file, byte_offset).  Rows sharing those two columns
    are copies of one delivery, so any one may be kept."""
    return raw.dropDuplicates(["dump_file", "byte_offset"])


def _integer(col: Column) -> Column:
    """A bigint when the text is an optional sign and ASCII digits in range,
    else null."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("bigint"))


def parse_records(raw: DataFrame, keep_value: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse raw records into page fields plus ``bad_reason``.

    ``bad_reason`` is null for a usable record, ``'null'`` for a null value,
    ``'bad_id'`` for a well-formed record whose page id is missing or not an
    integer, and ``'malformed'`` otherwise (not well formed, truncated, not a
    ``page`` root, or a required element missing).  Also returns the revision
    checksum fields ``sha1``, ``text_bytes`` and ``text_deleted``, the title
    that a redirect names, and the columns of ``raw`` named in ``keep``."""
    value = F.col("value")
    p = raw.select(
        "dump_file",
        "byte_offset",
        "landed_at",
        *(["value"] if keep_value else []),
        *keep,
        value.isNull().alias("_null"),
        (value.rlike("\\A\\s*+<page[\\s>]") & value.rlike("</page>\\s*+\\z")).alias("_page_root"),
        # The parser drops a text of white space only.
        F.regexp_extract(value, "<text(?:\\s[^>]*+)?>(\\s++)</text>", 1).alias("_blank"),
        # A generator around the parse: filters on parsed fields cannot be
        # pushed below it, so Catalyst never copies the parse into them and
        # each record is parsed exactly once.
        F.inline(F.array(F.struct(F.from_xml(value, RECORD_SCHEMA, XML_OPTIONS).alias("x")))),
    )
    rev = F.col("x.revision")
    text_el = rev.getField("text")
    id_ = _integer(F.col("x.id"))
    rev_id = _integer(rev.getField("id"))
    rev_ts = F.try_to_timestamp(rev.getField("timestamp"), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    well_formed = F.col("x").isNotNull() & F.col("x._corrupt_record").isNull() & F.col("_page_root")
    required = (
        F.col("x.title").isNotNull() & rev.isNotNull() & rev_id.isNotNull()
        & rev_ts.isNotNull() & text_el.isNotNull()
    )
    reason = (
        F.when(F.col("_null"), F.lit(BAD_NULL))
        .when(~well_formed, F.lit(BAD_MALFORMED))
        .when(id_.isNull(), F.lit(BAD_ID))
        .when(~required, F.lit(BAD_MALFORMED))
    )
    return p.select(
        "dump_file",
        "byte_offset",
        "landed_at",
        *(["value"] if keep_value else []),
        *keep,
        id_.alias("id"),
        F.col("x.title").alias("title"),
        F.col("x.ns").try_cast("int").alias("ns"),
        rev_id.alias("rev_id"),
        _integer(rev.getField("parentid")).alias("parent_id"),
        rev_ts.alias("rev_ts"),
        F.col("x.redirect").isNotNull().alias("is_redirect"),
        F.col("x.redirect._title").alias("redirect_title"),
        F.coalesce(F.nullif(text_el.getField("_VALUE"), F.lit("")), F.col("_blank"), F.lit("")).alias("text"),
        rev.getField("sha1").alias("sha1"),
        _integer(text_el.getField("_bytes")).alias("text_bytes"),
        text_el.getField("_deleted").isNotNull().alias("text_deleted"),
        reason.alias("bad_reason"),
    )


def page_fields(parsed: DataFrame) -> DataFrame:
    """Usable records only, with the page field columns."""
    return parsed.filter(F.col("bad_reason").isNull()).select(*PAGE_FIELD_COLUMNS)


def bad_records(parsed_with_value: DataFrame) -> DataFrame:
    """Records that cannot be used, with their reason and raw value."""
    return parsed_with_value.filter(F.col("bad_reason").isNotNull()).select(
        "dump_file", "byte_offset", F.col("bad_reason").alias("reason"), "value"
    )


def write_quarantine(raw: DataFrame, path: str) -> dict[str, int]:
    """Write the records that cannot be used to ``path``, each once, and count
    them per reason.  Only these records are shuffled, not the dump."""
    observed = Observation("quarantined")
    # Records scanned from dump files have no offset, so their text tells them apart.
    bad = bad_records(parse_records(raw, keep_value=True)).dropDuplicates(["dump_file", "byte_offset", "value"])
    counts = [F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in (BAD_NULL, BAD_ID, BAD_MALFORMED)]
    bad.observe(observed, *counts).write.parquet(path)
    return {reason: int(n) for reason, n in observed.get.items()}
