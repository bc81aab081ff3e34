"""Text files: the single-file vocabulary sink and numbered line reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_single_text_file(lines: DataFrame, path: str, order) -> None:
    """Write a one-column string DataFrame as exactly one part file, sorted
    by ``order``; fails if ``path`` exists."""
    lines.repartition(1).sortWithinPartitions(*order).select("value").write.mode(
        "errorifexists"
    ).text(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with their 1-based position.

    Numbering is distributed: each partition's row count gives its offset
    (one small row per partition), and a row's number is its partition's
    offset plus its index inside the partition, as packed into
    ``monotonically_increasing_id``.  Partitions of one file follow its byte
    order, so positions are file positions."""
    rows = spark.read.text(path).select(
        "value",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    counts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = rows.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + (F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)) + 1)
        .alias("line_no"),
        F.col("value").alias("line"),
    )
    return numbered
