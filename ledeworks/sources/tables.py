"""Reading the input tables of a wiki dump landing area.

A landing area is a folder with one Parquet table per relation:
``page_xml`` (raw page records), ``dump_files`` (the manifest), ``lexicon``
and ``stop_words`` (reference tables), and optionally a ``documents`` table
of plain texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_COLUMNS = ("dump_file", "byte_offset", "landed_at", "value")

# Parquet writers commonly cut row groups near this size; a file yields at
# most about one scan task per row group.
ROW_GROUP_BYTES = 128 * 1024 * 1024


def spread(df: DataFrame, min_tasks: int | None = None) -> DataFrame:
    """Round-robin repartition a scan whose files are too few to keep every
    core busy; leave it alone otherwise.

    Text parsing and cleaning cost far more per byte than a shuffle, so a
    handful of large row groups is worth spreading.  A table made of many
    files (the normal case at scale) is returned unchanged and pays no
    shuffle."""
    spark = df.sparkSession
    want = min_tasks or spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if not files or len(files) >= want:
        return df
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    tasks = 0
    for f in files:
        path = jvm.org.apache.hadoop.fs.Path(f)
        size = path.getFileSystem(conf).getFileStatus(path).getLen()
        tasks += max(1, size // ROW_GROUP_BYTES)
    if tasks >= want:
        return df
    return df.repartition(want * 2)


def table_path(base: str, name: str) -> str:
    return base.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def raw_records(spark: SparkSession, base: str) -> DataFrame:
    """Raw page records: dump_file, byte_offset, landed_at, value."""
    return spread(read_table(spark, base, "page_xml").select(*RAW_COLUMNS))
