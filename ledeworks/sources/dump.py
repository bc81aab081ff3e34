"""Scanning MediaWiki XML dump files into one raw record per ``<page>``.

The text reader splits files on a record separator, so large files (plain or
bzip2, whose blocks Hadoop can split) are read by many tasks at once; the
line reader guarantees that each record is read by exactly one task even when
it crosses a split boundary.  Splitting on ``<page>`` rather than on
``</page>`` means a record cut off at the end of a partial file is seen as a
piece with no end tag, instead of being silently completed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_START = "<page>"
PAGE_END = "</page>"


def scan_dump(spark: SparkSession, path: str, keep_truncated: bool = False) -> DataFrame:
    """One row per page element in the dump files under ``path``.

    Columns: ``dump_file`` (file name) and ``value`` (the exact characters
    from ``<page>`` through ``</page>``).  With ``keep_truncated`` a last
    record that lacks its end tag is returned as it stands (so that it can be
    quarantined); otherwise it is dropped."""
    pieces = spark.read.option("lineSep", PAGE_START).option("wholetext", "false").text(path)
    pieces = pieces.select(
        F.col("_metadata.file_name").alias("dump_file"),
        F.col("value").alias("piece"),
    )
    end = F.instr("piece", PAGE_END)
    complete = F.concat(F.lit(PAGE_START), F.substring("piece", F.lit(1), end + (len(PAGE_END) - 1)))
    # The piece before the first <page> of a file is the dump header.
    is_header = F.col("piece").contains("<mediawiki") | F.col("piece").contains("<siteinfo")
    value = F.when(end > 0, complete)
    if keep_truncated:
        value = value.when(~is_header, F.concat(F.lit(PAGE_START), F.col("piece")))
    return pieces.select("dump_file", value.alias("value")).filter(F.col("value").isNotNull())
