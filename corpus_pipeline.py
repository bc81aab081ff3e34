"""Corpus preparation for language-model training, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  ``sf_dir``
is the folder of the input tables.  Null and empty texts pass all stages (as
near duplicates they are never copies of another text).  Extra columns stay
whatever their names, but ``pieces``, which the last stage fills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledeworks.llm.annotate import free_name
from ledeworks.llm.decontaminate import remove_leaks
from ledeworks.llm.jaccard_join import jaccard_components
from ledeworks.llm.secrets import rank_file, redact_secrets
from ledeworks.llm.sentencepiece_fst import encode_pieces, piece_model
from ledeworks.llm.toxicity import score_toxicity, train_toxicity
from ledeworks.session import fresh_dir
from ledeworks.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.7."""
    model, score = train_toxicity(docs, read_table(spark, sf_dir, "labels")), free_name(docs, "toxicity")
    return score_toxicity(docs, model, into=score).where(F.col(score) < 0.7).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id,
    or one without an id if none has any.  Rows that repeat an id and its text
    are one document; one id may stand for several texts."""
    key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.coalesce(F.unhex(F.md5("text")), F.lit(b"")).alias("text"))
    name = free_name(docs, "document")
    keyed = docs.withColumn(name, key)
    groups = jaccard_components(keyed, name)
    kept = groups.where(F.col(name) == F.col("component_id")).groupBy(name).agg(F.count("*").alias("n")).checkpoint()
    rows_of = lambda some: keyed.join(some, name, "left_semi").drop(name)
    return rows_of(kept.where("n = 1")).union(rows_of(kept.where("n > 1")).dropDuplicates(["doc_id", "text"]))


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share with the benchmark."""
    return _measured(remove_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with secrets replaced by a mark."""
    return _measured(redact_secrets(docs, rank_file()))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their SentencePiece ids in ``pieces``."""
    return encode_pieces(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("secrets", mask_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared
    folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
