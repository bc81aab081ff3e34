"""Adding computed columns to a table of texts, and cutting spans out."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

SPANS = "array<struct<start:int,end:int>>"


def slices(batch: pa.RecordBatch, column: int, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most`` bytes of text (or
    list items), or one row."""
    values = batch.column(column)
    lists = pa.types.is_list(values.type)
    sizes = pc.fill_null(pc.list_value_length(values) if lists else pc.binary_length(values), 0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and held + size > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``docs`` has no such column."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def annotate(
    docs: DataFrame, text_column: str, into: str, kind: str,
    compute: Callable[[pa.RecordBatch, pa.Array], pa.Array], finish: Callable[[], None] = lambda: None,
) -> DataFrame:
    """``docs`` with a column ``into`` of the type ``kind`` (DDL; a list of
    fields is a struct), which ``compute`` makes from each batch and its text
    column.  A column of that name is replaced, so extra columns never clash.
    ``finish`` runs at the end of each task, to free what ``compute`` keeps:
    Spark uses the same process for later jobs."""
    names = [c for c in docs.columns if c.lower() != into.lower()]
    at = [c.lower() for c in names].index(text_column.lower())
    old = [c for c in docs.columns if c.lower() == into.lower()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, at):
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], compute(batch, batch.column(at))], [*names, into])
        finish()
        pa.default_memory_pool().release_unused()

    schema = StructType([docs.schema[c] for c in names]).add(into, DataType.fromDDL(kind))
    return docs.select(*names, *old).mapInArrow(run, schema)


def cut_spans(text: Column, spans: Column, mark: str = "") -> Column:
    """The text with each span (start and end in code points, sorted, apart)
    replaced by ``mark``."""
    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
    pieces = F.transform(F.arrays_zip(ends.alias("a"), starts.alias("b")), lambda p: F.substring(text, p["a"] + 1, p["b"] - p["a"]))
    return F.when(F.size(spans) > 0, F.array_join(pieces, mark)).otherwise(text)
