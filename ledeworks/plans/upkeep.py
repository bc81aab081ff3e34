"""Keeping a built dataset up to date with later dump files.

A dataset that is to be kept has a table of revision keys beside its outputs:
for every page ever seen, the timestamp and id of its current revision, also
where that revision gives no article.  Later records are compared with these
keys, so late older revisions change nothing.

A refresh writes a new version of the dataset to a folder of its own, and
readers keep the old one as long as they like.  Only pages with a new current
revision are cleaned and lemmatized; all other rows are copied.  The vocabulary
is the old one plus the words of the new rows less those of the rows they
replace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledeworks import session as ss
from ledeworks.operators import vocabulary as voc
from ledeworks.operators.lemmas import Lemmatizer, export_lemmas, lemmatize_pages
from ledeworks.plans import build, refresh
from ledeworks.plans.changes import mark_base_records
from ledeworks.plans.outputs import dataset_options, read_vocabulary_file
from ledeworks.sources import records as rec
from ledeworks.sources.tables import raw_records, read_table

KEYS = "revisions"


def _fields(records: DataFrame) -> DataFrame:
    return rec.page_fields(rec.parse_records(records))


def start_dataset(spark: SparkSession, options: build.BuildOptions, records: DataFrame) -> None:
    """Build all outputs from raw ``records``, with the keys for a refresh.
    ``options.input`` only names where the records came from."""
    ss.shared_dir(spark)
    state = refresh.base_state(_fields(records), options.page_options()).checkpoint()
    build.build_dataset(spark, options, pages=refresh.pages_of(state), show=False)
    state.select("id", "rev_ts", "rev_id").write.parquet(options.path(KEYS))


def new_revisions(records: DataFrame, keys: DataFrame, options: build.BuildOptions) -> DataFrame:
    """Pages whose current revision is among ``records``: id, rev_ts, rev_id
    and page, which is null if the revision gives no article."""
    latest = refresh._latest(_fields(records)).alias("c")
    older = F.col("k.id").isNull() | (F.struct("c.rev_ts", "c.rev_id") > F.struct("k.rev_ts", "k.rev_id"))
    return refresh._with_pages(latest.join(keys.alias("k"), "id", "left").where(older).select("id", "c.rev_ts", "c.rev_id", "title", "text"), options.page_options())


def changed_vocabulary(old: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """``old`` (word, count) less the tokens of the lemmatized pages ``removed``
    and plus those of ``added``.  Words with none left are gone."""
    signed = lambda pages, sign: voc.vocabulary(pages).select("word", (sign * F.col("count")).alias("count"))
    total = old.union(signed(removed, -1)).union(signed(added, 1)).groupBy("word").agg(F.sum("count").alias("count"))
    return total.where("count > 0")


def refresh_dataset(spark: SparkSession, old: build.BuildOptions, new: build.BuildOptions, records: DataFrame) -> None:
    """Write the dataset at ``old`` to ``new``, brought up to date with the raw
    ``records``: the result is that of a build from all records.

    Both options have all three outputs and differ in ``output_base`` only.
    Records may come in any order, repeatedly, or late."""
    ss.shared_dir(spark)
    read = lambda options, name: spark.read.parquet(options.path(name))
    keys = read(old, KEYS)
    changed = new_revisions(records, keys, new).checkpoint()
    ids = changed.select("id")
    outputs = build.Outputs(spark, new)
    kept = lambda table: table.join(ids, "id", "left_anti")
    table = lambda rows: lambda path: build.write_table(rows, path)

    pages = refresh.pages_of(changed)
    outputs.commit(build.PAGES, new.path(new.pages_name), table(kept(read(old, old.pages_name)).unionByName(pages)))

    lemmatizer = Lemmatizer(spark, spark.read.parquet(new.lexicon))
    lemmas = export_lemmas(lemmatize_pages(pages, lemmatizer, spark.read.parquet(new.stop_words))).checkpoint()
    before = read(old, old.lemmatized_name)
    outputs.commit(build.LEMMATIZED, new.path(new.lemmatized_name), table(kept(before).unionByName(lemmas)))

    arrays = build.lemma_arrays_from_export
    words = changed_vocabulary(
        read_vocabulary_file(spark, old.path(old.vocabulary_name)), arrays(before.join(ids, "id", "left_semi")), arrays(lemmas))
    outputs.commit(build.VOCABULARY, new.path(new.vocabulary_name), lambda path: build.write_vocabulary(words, path))
    kept(keys).unionByName(changed.select("id", "rev_ts", "rev_id")).write.parquet(new.path(KEYS))


def dataset_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Build the dataset from the full articles dump, then bring it up to date
    with all other files.  Returns the refreshed vocabulary: word, count."""
    raw = mark_base_records(raw_records(spark, base), read_table(spark, base, "dump_files"))
    old, new = dataset_options(spark, base), dataset_options(spark, base)
    start_dataset(spark, old, raw.where("in_base"))
    refresh_dataset(spark, old, new, raw.where("not in_base"))
    return read_vocabulary_file(spark, new.path(new.vocabulary_name))
