"""Pages to lemmatized pages: normalize, tokenize, lemmatize, filter.

Lemmas come from a (form, lemma) lexicon table.  Two strategies give the
same result:

* ``lookup`` (default while the lexicon is small): the lexicon is collected
  once, after its row count is checked against ``max_lookup_forms``, and
  shipped to executors as a broadcast dictionary; an Arrow UDF maps each token
  array in place and looks up each different token of a batch once.  Tokens
  stay in Arrow's buffers, since as Python strings they take many times the
  memory.  No shuffle: token arrays never leave the partition that produced
  them.
* ``join`` (any lexicon size): tokens are exploded with their position,
  joined to the lexicon on form (Spark picks broadcast or sort-merge from the
  lexicon's size), and regrouped per token array in position order.

Stop words are usually a small list, applied inside the array filter after a
check of its size; a larger table is applied with a join and a regroup.  The
lemma filter also rates each different lemma of a batch once, in the same pass
through Python as the lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledeworks.functions.text import (
    NUMBER_TOKEN, drop_stop_words, filter_lemmas, is_number, is_word, join_tokens, normalize, tokenize,
)

MAX_LOOKUP_FORMS = 2_000_000
MAX_STOP_WORDS = 100_000


class ReferenceTableTooLarge(ValueError):
    pass


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """Collect a small reference table after checking its size."""
    n = df.count()
    if n > limit:
        raise ReferenceTableTooLarge(f"{what} has {n} rows, more than {limit}")
    return df.collect()


def stop_word_list(stop_words: DataFrame, limit: int = MAX_STOP_WORDS) -> list[str]:
    return sorted(r[0] for r in collect_bounded(stop_words.select("word"), limit, "stop word list"))


def with_values(lists: pa.ListArray, values: pa.Array) -> pa.ListArray:
    """Lists of the same lengths, and null in the same places, over other
    ``values``: one for each of ``lists.values``."""
    return pa.Array.from_buffers(pa.list_(values.type), len(lists), lists.buffers()[:2], offset=lists.offset, children=[values])


def _lookup_udf(spark: SparkSession, lexicon: DataFrame, limit: int):
    rows = collect_bounded(lexicon.select("form", "lemma"), limit, "lexicon")
    table = spark.sparkContext.broadcast({r[0]: r[1] for r in rows})

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def lemmatize_arrays(tokens: pa.Array) -> pa.Array:
        get = table.value.get
        coded = tokens.values.dictionary_encode()
        lemmas = pa.array([get(t, t) for t in coded.dictionary.to_pylist()], coded.dictionary.type)
        return with_values(tokens, lemmas.take(coded.indices))

    return lemmatize_arrays


@dataclass
class Lemmatizer:
    """Maps token arrays to lemma arrays with a lexicon table."""

    spark: SparkSession
    lexicon: DataFrame
    strategy: str = "auto"
    max_lookup_forms: int = MAX_LOOKUP_FORMS

    def __post_init__(self):
        self._udf = None
        if self.strategy in ("auto", "lookup"):
            try:
                self._udf = _lookup_udf(self.spark, self.lexicon, self.max_lookup_forms)
                self.strategy = "lookup"
            except ReferenceTableTooLarge:
                if self.strategy == "lookup":
                    raise
                self.strategy = "join"

    def column(self, tokens: Column) -> Column:
        """Lemma array for a token array (lookup strategy only)."""
        return self._udf(tokens)

    def apply(self, df: DataFrame, columns: list[str]) -> DataFrame:
        """Replace each token array column in ``columns`` by its lemmas."""
        if self.strategy == "lookup":
            return df.withColumns({c: self.column(F.col(c)) for c in columns})
        forms = self.lexicon.select(F.col("form").alias("_tok"), F.col("lemma").alias("_lemma"))
        for c in columns:
            df = _by_token(df, c, forms, F.coalesce("_lemma", "_tok"))
        return df


def _by_token(df: DataFrame, column: str, table: DataFrame, value: Column) -> DataFrame:
    """Replace each array in ``column`` by the values of its tokens, in their
    order and without nulls.  ``value`` may use the token, ``_tok``, and the
    columns of ``table``, which is joined on it.

    Arrays are told apart by their content, so rows need no key, and equal
    arrays are worked on once."""
    df = df.withColumn("_key", F.sha2(F.array_join(column, "\n"), 256))
    tokens = df.select("_key", column).dropDuplicates(["_key"]).select("_key", F.posexplode(column).alias("_pos", "_tok"))
    values = tokens.join(table, "_tok", "left").select("_key", "_pos", value.alias("_value")).where("_value is not null")
    arrays = values.groupBy("_key").agg(F.array_sort(F.collect_list(F.struct("_pos", "_value"))).alias("_pairs"))
    found = F.coalesce("_pairs._value", F.array().cast("array<string>"))
    return df.join(arrays, "_key", "left").withColumn(column, F.when(F.col(column).isNotNull(), found)).drop("_key", "_pairs")


def without_stop_words(
    df: DataFrame, columns: list[str], stop_words: list[str] | DataFrame,
    lemmas: bool = True, max_stop_words: int = MAX_STOP_WORDS,
) -> DataFrame:
    """Drop stop words from token arrays; with ``lemmas``, apply the whole
    lemma filter.

    ``stop_words`` is a list or a (word) DataFrame of any size.  One above
    ``max_stop_words`` rows is joined to the tokens instead of being written
    into the plan; the result is the same."""
    if isinstance(stop_words, DataFrame):
        try:
            stop_words = stop_word_list(stop_words, max_stop_words)
        except ReferenceTableTooLarge:
            stops = stop_words.select(F.col("word").alias("_tok"), F.lit(True).alias("_stop")).distinct()
            token, kept = F.col("_tok"), F.col("_stop").isNull()
            value = F.when(kept, token)
            if lemmas:
                value = F.when(is_word(token) & kept, token).when(is_number(token), F.lit(NUMBER_TOKEN))
            for c in columns:
                df = _by_token(df, c, stops, value)
            return df
    rule = filter_lemmas if lemmas else drop_stop_words
    return df.withColumns({c: rule(F.col(c), stop_words) for c in columns})


def lemmatize_pages(
    pages: DataFrame,
    lemmatizer: Lemmatizer,
    stop_words: list[str] | DataFrame,
    fields=("summary", "body"),
    max_stop_words: int = MAX_STOP_WORDS,
) -> DataFrame:
    """Pages (id, title, summary, body strings) to lemma arrays per field.

    Each field goes through normalize, tokenize, lemmatize and the lemma
    filter on its own; id and title pass through and no page is dropped.
    ``stop_words`` is a list or a (word) DataFrame of any size."""
    df = pages.select("id", "title", *[tokenize(normalize(F.col(f))).alias(f) for f in fields])
    df = without_stop_words(lemmatizer.apply(df, list(fields)), list(fields), stop_words, max_stop_words=max_stop_words)
    return df.select("id", "title", *fields)


def export_lemmas(lemmatized: DataFrame) -> DataFrame:
    """Lemma arrays joined with single spaces for export."""
    return lemmatized.select(
        "id", "title", join_tokens(F.col("summary")).alias("summary"),
        join_tokens(F.col("body")).alias("body"),
    )
