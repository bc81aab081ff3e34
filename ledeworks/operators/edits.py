"""What each revision of a page changed.

Revisions are dealt to tasks by ranges of (page, time, revision), so each task
compares neighbours as it reads them, and a page with very many revisions is
spread over many tasks.  The pairs that two tasks share are compared last.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledeworks.functions.linediff import line_changes
from ledeworks.session import fresh_dir

ORDER = ("id", "rev_ts", "rev_id")
CHANGES = "array<struct<line:int,removed:array<string>,added:array<string>>>"
_LINES = pa.list_(pa.string())
_ROW = pa.schema([
    ("part", pa.int32()), ("edge", pa.string()), ("id", pa.int64()), ("rev_ts", pa.int64()), ("rev_id", pa.int64()), ("text", pa.string()),
    ("old_rev_id", pa.int64()), ("changes", pa.list_(pa.struct([("line", pa.int32()), ("removed", _LINES), ("added", _LINES)])))])
_ROW_DDL = f"part int, edge string, id long, rev_ts long, rev_id long, text string, old_rev_id long, changes {CHANGES}"


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Changes between successive revisions of a page, and the first and last
    revision of the task (``edge``) with their texts."""
    part, before = TaskContext.get().partitionId(), None
    row = lambda **values: pa.RecordBatch.from_pylist([{"part": part, **values}], _ROW)
    for batch in batches:
        for k in range(batch.num_rows):
            now = {name: batch.column(name)[k].as_py() for name in (*ORDER, "text")}
            if before is None:
                yield row(edge="first", **now)
            elif all(now[c] == before[c] for c in ORDER):
                continue
            elif now["id"] == before["id"]:
                found = line_changes(before["text"], now["text"])
                yield row(**{c: now[c] for c in ORDER}, old_rev_id=before["rev_id"], changes=found)
            before = now
    if before is not None:
        yield row(edge="last", **before)


def revision_changes(revisions: DataFrame) -> DataFrame:
    """One row per revision but each page's first: id, rev_ts, rev_id,
    old_rev_id (the revision before it), removed, added (numbers of lines) and
    changes (line, removed, added; from top to bottom).

    ``revisions`` has id, rev_ts, rev_id and text; a null text is empty, and
    rows equal in the other three are one revision.  The texts are written to
    the shared folder once, before they are dealt out."""
    spark = revisions.sparkSession
    texts, compared = fresh_dir(spark, "revisions"), fresh_dir(spark, "revision-changes")
    revisions.select("id", F.unix_micros("rev_ts").alias("rev_ts"), "rev_id", F.coalesce("text", F.lit("")).alias("text")).write.parquet(texts)
    placed = spark.read.parquet(texts).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    placed.mapInArrow(_compare_neighbours, _ROW_DDL).write.parquet(compared)
    rows = spark.read.schema(_ROW_DDL).parquet(compared)

    # One row per task: its number and that of the task before it.
    tasks = rows.where("edge = 'last'").select("part", F.lag("part").over(Window.orderBy("part")).alias("earlier"))
    last = rows.where("edge = 'last'").select(F.col("part").alias("earlier"), *[F.col(c).alias(f"old_{c}") for c in (*ORDER, "text")])
    shared = rows.where("edge = 'first'").select("part", *ORDER, "text").join(tasks, "part").join(last, "earlier")
    changed = F.udf(lambda old, new: line_changes(old, new), CHANGES)("old_text", "text")
    # Equal revisions are always in one task, so these two differ.
    between = shared.where("id = old_id").select(*ORDER, "old_rev_id", changed.alias("changes"))
    found = rows.where("edge is null").select(*ORDER, "old_rev_id", "changes").union(between)
    total = lambda side: F.aggregate("changes", F.lit(0).cast("long"), lambda n, c: n + F.size(c[side])).alias(side)
    return found.select("id", F.timestamp_micros("rev_ts").alias("rev_ts"), "rev_id", "old_rev_id", total("removed"), total("added"), "changes")
