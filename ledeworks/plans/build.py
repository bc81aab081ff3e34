"""The dataset build: one parse of the dump feeds the page table, the
lemmatized table and the vocabulary file, with their statistics.

An output is complete once its path holds a small manifest (``_build.json``:
the build options and the row count), which is written last.  All rows are
first written to a fresh folder under ``<output base>/_staging/``, noted there
as complete, and then moved to the path.  Where the storage cannot move a folder
in one step, a stopped run may leave a part of the files behind; a rerun finds
the note and moves the rest.  Staging folders without a note are never read.

Later outputs read earlier ones back from storage (lemmas from the written
page table, the vocabulary from the written lemmatized table), which cuts
the lineage: a lost executor costs a re-read, not a re-parse of the dump.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledeworks import session as ss
from ledeworks.functions.markup import DEFAULT_DEPTH
from ledeworks.operators import pages as page_ops
from ledeworks.operators import revisions as rev_ops
from ledeworks.operators import stats as st
from ledeworks.operators import vocabulary as voc
from ledeworks.operators.lemmas import Lemmatizer, export_lemmas, lemmatize_pages
from ledeworks.sources import records as rec
from ledeworks.sources.dump import scan_dump
from ledeworks.sources.tables import spread
from ledeworks.sources.textfile import write_single_text_file

MANIFEST = "_build.json"
REPORT_SCHEMA = "output string, path string, row_count bigint"

PAGES = "pages"
LEMMATIZED = "lemmatized"
VOCABULARY = "vocabulary"


class BuildOptionsError(ValueError):
    pass


class OutputExistsError(FileExistsError):
    pass


@dataclass(frozen=True)
class BuildOptions:
    """Options of a dataset build.

    input: a folder of dump XML files (``input_format='dump'``) or a Parquet
        table of raw page records (``input_format='records'``).
    output_base: folder that receives the outputs; each output path is
        ``output_base + '/' + name`` (no doubled ``/``).
    pages_name, lemmatized_name, vocabulary_name: output names; None turns
        that output off.
    lexicon, stop_words: Parquet tables for lemmatization.
    """

    input: str | None
    output_base: str | None
    pages_name: str | None = None
    lemmatized_name: str | None = None
    vocabulary_name: str | None = None
    keep_body: bool = True
    newline_replacement: str | None = None
    input_format: str = "records"
    lexicon: str | None = None
    stop_words: str | None = None
    depth: int = DEFAULT_DEPTH

    def validate(self) -> None:
        if not self.input:
            raise BuildOptionsError("input is required")
        if not self.output_base:
            raise BuildOptionsError("output base path is required")
        if self.input_format not in ("records", "dump"):
            raise BuildOptionsError(f"unknown input format {self.input_format!r}")
        if (self.lemmatized_name or self.vocabulary_name) and not (self.lexicon and self.stop_words):
            raise BuildOptionsError("lexicon and stop_words are required for lemmas")

    def path(self, name: str) -> str:
        base = self.output_base
        return base + name if base.endswith("/") else base + "/" + name

    def outputs(self) -> list[tuple[str, str]]:
        named = [(PAGES, self.pages_name), (LEMMATIZED, self.lemmatized_name),
                 (VOCABULARY, self.vocabulary_name)]
        return [(kind, self.path(name)) for kind, name in named if name]

    def page_options(self) -> page_ops.PageOptions:
        return page_ops.PageOptions(
            keep_body=self.keep_body, newline_replacement=self.newline_replacement, depth=self.depth
        )

    def fingerprint(self) -> dict:
        return asdict(self)


def example_options(input: str | None, output_base: str | None, **kw) -> BuildOptions:
    """The example configuration: all three outputs, bodies kept, newlines
    replaced by one space."""
    defaults = dict(
        pages_name="wiki_summary_dataset",
        lemmatized_name="lemmatized_summary_dataset",
        vocabulary_name="vocabulary",
        keep_body=True,
        newline_replacement=" ",
    )
    defaults.update(kw)
    return BuildOptions(input=input, output_base=output_base, **defaults)


@dataclass
class BuildResult:
    report: DataFrame
    statistics: dict[str, DataFrame] = field(default_factory=dict)


def raw_input(spark: SparkSession, options: BuildOptions) -> DataFrame:
    if options.input_format == "dump":
        scanned = scan_dump(spark, options.input, keep_truncated=True)
        return scanned.select(
            "dump_file", F.lit(None).cast("bigint").alias("byte_offset"),
            F.lit(None).cast("timestamp").alias("landed_at"), "value",
        )
    return spread(spark.read.parquet(options.input).select("dump_file", "byte_offset", "landed_at", "value"))


def parse_to_pages(spark: SparkSession, options: BuildOptions, observation: Observation | None = None) -> DataFrame:
    """Dump records to the article table (no write).  With ``observation``
    the skipped records are counted per reason while the pages are written
    (``df.observe``: no extra pass)."""
    parsed = rec.parse_records(raw_input(spark, options))
    if observation is not None:
        reason = F.col("bad_reason")
        parsed = parsed.observe(
            observation,
            F.count(F.lit(1)).alias("records"),
            *[F.count(F.when(reason == r, 1)).alias(r) for r in (rec.BAD_NULL, rec.BAD_ID, rec.BAD_MALFORMED)],
        )
    fields = rec.page_fields(parsed)
    latest = rev_ops.latest_by_page(fields, ("id", "title", "text"))
    return page_ops.build_pages(latest, options.page_options())


def lemma_arrays_from_export(exported: DataFrame) -> DataFrame:
    """Space-joined lemmas back to arrays ('' gives an empty array)."""
    def arr(c):
        return F.when(F.col(c) == "", F.array().cast("array<string>")).otherwise(F.split(F.col(c), " "))
    return exported.select("id", "title", arr("summary").alias("summary"), arr("body").alias("body"))


class Outputs:
    """Staged, manifest-carrying outputs under one base folder."""

    def __init__(self, spark: SparkSession, options: BuildOptions):
        self.spark = spark
        self.options = options
        self.manifest_options = json.dumps(options.fingerprint(), sort_keys=True)
        self.run = ss.run_id()

    def complete(self, path: str) -> bool:
        """True if ``path`` holds a finished output of these options, or if
        only its move to ``path`` had to be finished."""
        text = ss.read_small_file(self.spark, path + "/" + MANIFEST) or self._finish_move(path)
        if text is None:
            if ss.exists(self.spark, path):
                raise OutputExistsError(f"{path} exists but was not written by a dataset build")
            return False
        if json.dumps(json.loads(text).get("options"), sort_keys=True) != self.manifest_options:
            raise OutputExistsError(f"{path} was written with other options")
        return True

    def _finish_move(self, path: str) -> str | None:
        name = path.rstrip("/").rsplit("/", 1)[-1]
        folder = self.options.path("_staging")
        for note in ss.list_files(self.spark, folder):
            staging = f"{folder}/{note.removesuffix('.json')}"
            if re.fullmatch(re.escape(name) + r"-[0-9a-f]{12}\.json", note) and (ss.exists(self.spark, staging) or ss.exists(self.spark, path)):
                text = ss.read_small_file(self.spark, f"{folder}/{note}")
                self._publish(staging, path, text)
                return text
        return None

    def _publish(self, staging: str, path: str, manifest: str) -> None:
        """Move complete rows into place, then mark them as complete."""
        if ss.exists(self.spark, path) or not ss.rename(self.spark, staging, path):
            there = set(ss.list_files(self.spark, path))
            for file in ss.list_files(self.spark, staging):
                if file not in there and not ss.move_file(self.spark, f"{staging}/{file}", f"{path}/{file}"):
                    raise OSError(f"could not move {staging}/{file} to {path}")
        ss.write_small_file(self.spark, path + "/" + MANIFEST, manifest)

    def commit(self, kind: str, path: str, write: Callable[[str], int]) -> None:
        """Let ``write`` fill a staging folder, and publish it at ``path``."""
        name = path.rstrip("/").rsplit("/", 1)[-1]
        staging = self.options.path(f"_staging/{name}-{self.run}")
        rows = write(staging)
        if ss.exists(self.spark, path):
            raise OutputExistsError(f"{path} appeared while the build ran")
        manifest = json.dumps({"output": kind, "rows": rows, "options": json.loads(self.manifest_options)})
        ss.write_small_file(self.spark, staging + ".json", manifest)
        self._publish(staging, path, manifest)


def write_table(rows: DataFrame, path: str) -> int:
    """Write rows as Parquet; their number."""
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.parquet(path).count()


def write_vocabulary(vocab: DataFrame, path: str) -> int:
    """Write ``word<TAB>count`` lines as one file, the most frequent first;
    their number."""
    lines = vocab.select("word", "count", F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value"))
    write_single_text_file(lines, path, [F.col("count").desc(), F.col("word").asc()])
    return vocab.sparkSession.read.text(path).count()


def build_dataset(
    spark: SparkSession,
    options: BuildOptions,
    resume: bool = False,
    on_output_done: Callable[[str, str], None] | None = None,
    show: bool = True,
    pages: DataFrame | None = None,
) -> BuildResult:
    """Run the dataset build and return one report row per output:
    output, path, row_count (rows a read of the path returns; lines for the
    vocabulary).

    Without ``resume`` the build fails, before any work, if an output path
    exists.  With ``resume`` finished outputs of the same options are kept
    and reported, and only missing ones are built; an output written with
    other options is an error.  ``on_output_done(kind, path)`` is called
    after each output is committed.  ``pages`` is the article table, where it
    was made before; else the input is parsed."""
    options.validate()
    outs = Outputs(spark, options)
    todo = options.outputs()
    done = {}
    for kind, path in todo:
        if resume:
            done[kind] = outs.complete(path)
        elif ss.exists(spark, path):
            raise OutputExistsError(f"output path exists: {path}")
        else:
            done[kind] = False
    paths = dict(todo)
    stats: dict[str, DataFrame] = {}

    pages_df = None
    skipped: dict | None = None
    if PAGES in paths:
        if not done[PAGES]:
            observed = Observation("skipped_records")
            built = parse_to_pages(spark, options, observed) if pages is None else pages
            outs.commit(PAGES, paths[PAGES], lambda target: write_table(built, target))
            skipped = dict(observed.get) if pages is None else None
            if show and skipped is not None:
                print("Records read and skipped: " + ", ".join(f"{k} {v}" for k, v in skipped.items()))
            if on_output_done:
                on_output_done(PAGES, paths[PAGES])
        pages_df = spark.read.parquet(paths[PAGES])
        stats["page_stats"] = st.describe(st.page_lengths(pages_df), st.PAGE_LENGTH_METRICS)
        if show:
            print(f"Articles processed: {pages_df.count()}")
            stats["page_stats"].orderBy("metric").show(truncate=False)

    needs_lemmas = (LEMMATIZED in paths and not done[LEMMATIZED]) or (
        VOCABULARY in paths and not done[VOCABULARY] and LEMMATIZED not in paths
    )
    lemmatized = None
    if needs_lemmas:
        if pages_df is None:
            # Vocabulary-only run: the parsed pages have one consumer (the
            # lemma chain), so they stream straight into it without a write.
            pages_df = parse_to_pages(spark, options) if pages is None else pages
        lemmatizer = Lemmatizer(spark, spark.read.parquet(options.lexicon))
        lemmatized = lemmatize_pages(pages_df, lemmatizer, spark.read.parquet(options.stop_words))

    if LEMMATIZED in paths:
        if not done[LEMMATIZED]:
            exported = export_lemmas(lemmatized)
            outs.commit(LEMMATIZED, paths[LEMMATIZED], lambda target: write_table(exported, target))
            if on_output_done:
                on_output_done(LEMMATIZED, paths[LEMMATIZED])
        lemmatized = lemma_arrays_from_export(spark.read.parquet(paths[LEMMATIZED]))
        stats["token_stats"] = st.describe(st.token_lengths(lemmatized), st.TOKEN_LENGTH_METRICS)
        if show:
            lemmatized.orderBy("id").limit(10).show(10, truncate=False)
            stats["token_stats"].orderBy("metric").show(truncate=False)

    if VOCABULARY in paths and not done[VOCABULARY]:
        vocab = voc.vocabulary(lemmatized)
        outs.commit(VOCABULARY, paths[VOCABULARY], lambda target: write_vocabulary(vocab, target))
        if on_output_done:
            on_output_done(VOCABULARY, paths[VOCABULARY])

    rows = []
    for kind, path in todo:
        if kind == VOCABULARY:
            n = spark.read.text(path).count()
        else:
            n = spark.read.parquet(path).count()
        rows.append((kind, path, n))
    if skipped is not None:
        stats["skipped_records"] = spark.createDataFrame(
            [(k, int(v)) for k, v in skipped.items()], "reason string, records bigint"
        )
    return BuildResult(spark.createDataFrame(rows, REPORT_SCHEMA), stats)
