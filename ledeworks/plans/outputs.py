"""Table-level jobs that write outputs: the dataset build and its single
output variants, and the page table round trip.

Each job writes under a fresh folder inside the session's shared folder
(``spark.checkpoint.dir``) and returns what a read of the written output
gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledeworks import session as ss
from ledeworks.plans.build import BuildOptions, build_dataset, example_options
from ledeworks.sources.tables import table_path


def _options(spark: SparkSession, base: str, name: str, **kw) -> BuildOptions:
    return BuildOptions(
        input=table_path(base, "page_xml"),
        output_base=ss.fresh_dir(spark, name),
        lexicon=table_path(base, "lexicon"),
        stop_words=table_path(base, "stop_words"),
        **kw,
    )


def dataset_options(spark: SparkSession, base: str) -> BuildOptions:
    """The example configuration over the records table of ``base``."""
    return example_options(
        table_path(base, "page_xml"),
        ss.fresh_dir(spark, "dataset"),
        lexicon=table_path(base, "lexicon"),
        stop_words=table_path(base, "stop_words"),
    )


def dataset_build(spark: SparkSession, base: str) -> DataFrame:
    """All three outputs with the example options; one report row each."""
    return build_dataset(spark, dataset_options(spark, base)).report


def page_build(spark: SparkSession, base: str) -> DataFrame:
    o = _options(spark, base, "pages", pages_name="wiki_summary_dataset")
    build_dataset(spark, o)
    return spark.read.parquet(o.path(o.pages_name))


def summary_only_build(spark: SparkSession, base: str) -> DataFrame:
    o = _options(spark, base, "summaries", pages_name="wiki_summary_dataset", keep_body=False)
    build_dataset(spark, o)
    return spark.read.parquet(o.path(o.pages_name))


def lemma_build(spark: SparkSession, base: str) -> DataFrame:
    o = _options(
        spark, base, "lemmas", pages_name="wiki_summary_dataset",
        lemmatized_name="lemmatized_summary_dataset",
    )
    build_dataset(spark, o)
    return spark.read.parquet(o.path(o.lemmatized_name))


def read_vocabulary_file(spark: SparkSession, path: str) -> DataFrame:
    """word, count from ``word<TAB>count`` lines."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(
        parts.getItem(0).alias("word"), parts.getItem(1).cast("bigint").alias("count")
    )


def vocabulary_build(spark: SparkSession, base: str) -> DataFrame:
    o = _options(spark, base, "vocabulary", vocabulary_name="vocabulary")
    build_dataset(spark, o)
    return read_vocabulary_file(spark, o.path(o.vocabulary_name))


def write_pages(pages: DataFrame, path: str) -> None:
    """The page table as Parquet; an existing path is an error."""
    pages.write.mode("errorifexists").parquet(path)


def pages_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    from ledeworks.plans.pages import pages

    path = ss.fresh_dir(spark, "pages-roundtrip")
    write_pages(pages(spark, base), path)
    return spark.read.parquet(path)
