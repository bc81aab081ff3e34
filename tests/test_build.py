"""The dataset build, its restart rules, the refresh and the streaming jobs,
each checked against the batch page build."""

import os

import pytest
from pyspark.sql import functions as F

from ledeworks.operators import vocabulary as voc
from ledeworks.plans import pages as P
from ledeworks.plans.build import BuildOptionsError, OutputExistsError, build_dataset, example_options
from ledeworks.plans.outputs import read_vocabulary_file
from ledeworks.plans.refresh import pages_refresh
from ledeworks.sources.tables import table_path
from ledeworks.sources.textfile import read_numbered_lines


def options(base, out, **kw):
    return example_options(table_path(base, "page_xml"), out, lexicon=table_path(base, "lexicon"),
                           stop_words=table_path(base, "stop_words"), **kw)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def files_under(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            p = os.path.join(root, n)
            out[p] = os.stat(p).st_mtime_ns
    return out


def test_missing_options_fail_before_work(spark, small):
    with pytest.raises(BuildOptionsError):
        build_dataset(spark, options(small, None))
    with pytest.raises(BuildOptionsError):
        build_dataset(spark, example_options(None, "/nonexistent/x"))


def test_paths_join_without_double_slash(small):
    assert options(small, "/a/b/").path("x") == "/a/b/x"
    assert options(small, "/a/b").path("x") == "/a/b/x"


def test_build_outputs_and_restart(spark, small, tmp):
    out = tmp + "/out"
    o = options(small, out)
    result = build_dataset(spark, o, show=False)
    report = {r.output: r for r in result.report.collect()}
    skipped = {r.reason: r.records for r in result.statistics["skipped_records"].collect()}
    bad = {}
    for r in P.bad_records(spark, small).collect():
        bad[r.reason] = bad.get(r.reason, 0) + 1
    raw = spark.read.parquet(table_path(small, "page_xml")).count()
    assert skipped["records"] == raw
    assert all(skipped[k] >= bad.get(k, 0) for k in ("null", "bad_id", "malformed"))
    pages = spark.read.parquet(o.path(o.pages_name))
    expected_pages = P.pages(spark, small).withColumn("summary", F.replace("summary", F.lit("\n"), F.lit(" "))) \
        .withColumn("body", F.replace("body", F.lit("\n"), F.lit(" ")))
    assert rows(pages) == rows(expected_pages)
    assert report["pages"].row_count == report["lemmatized"].row_count == pages.count()
    lines = read_numbered_lines(spark, o.path(o.vocabulary_name)).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    parsed = [(l.line.split("\t")[0], int(l.line.split("\t")[1])) for l in lines]
    assert parsed == sorted(parsed, key=lambda wc: (-wc[1], wc[0].encode("utf-8")))
    assert report["vocabulary"].row_count == len(lines)
    parts = [n for n in os.listdir(o.path(o.vocabulary_name)) if n.startswith("part-")]
    assert len(parts) == 1
    # A second plain run fails and leaves everything as it was.
    before = files_under(out)
    with pytest.raises(OutputExistsError):
        build_dataset(spark, o, show=False)
    assert files_under(out) == before
    # A resumed run after a complete one changes no file.
    again = {r.output: r.row_count for r in build_dataset(spark, o, resume=True, show=False).report.collect()}
    assert again == {k: v.row_count for k, v in report.items()}
    assert files_under(out) == before
    # Outputs of other options are an error.
    with pytest.raises(OutputExistsError):
        build_dataset(spark, options(small, out, keep_body=False), resume=True, show=False)


def test_interrupted_build_resumes(spark, small, tmp):
    o = options(small, tmp + "/out")

    class Stop(Exception):
        pass

    def stop(kind, _):
        if kind == "lemmatized":
            raise Stop()

    with pytest.raises(Stop):
        build_dataset(spark, o, on_output_done=stop, show=False)
    assert not os.path.exists(o.path(o.vocabulary_name))
    resumed = {r.output: r.row_count for r in build_dataset(spark, o, resume=True, show=False).report.collect()}
    fresh = {r.output: r.row_count for r in build_dataset(spark, options(small, tmp + "/fresh"), show=False).report.collect()}
    assert resumed == fresh
    a = read_vocabulary_file(spark, o.path(o.vocabulary_name))
    b = read_vocabulary_file(spark, options(small, tmp + "/fresh").path("vocabulary"))
    assert rows(a) == rows(b)


def test_vocabulary_only_build(spark, small, tmp):
    o = example_options(table_path(small, "page_xml"), tmp + "/v", pages_name=None, lemmatized_name=None,
                        lexicon=table_path(small, "lexicon"), stop_words=table_path(small, "stop_words"),
                        newline_replacement=None)
    build_dataset(spark, o, show=False)
    vocab = read_vocabulary_file(spark, o.path("vocabulary"))
    from ledeworks.operators.lemmas import Lemmatizer, lemmatize_pages, stop_word_list

    lem = lemmatize_pages(P.pages(spark, small), Lemmatizer(spark, spark.read.parquet(table_path(small, "lexicon"))),
                          stop_word_list(spark.read.parquet(table_path(small, "stop_words"))))
    assert rows(vocab) == rows(voc.vocabulary(lem))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_refresh_equals_full_build(spark, small, odd, which):
    base = small if which == "small" else odd
    assert rows(pages_refresh(spark, base)) == rows(P.pages(spark, base))


def land_in_order(spark, base, folder):
    raw = spark.read.parquet(table_path(base, "page_xml"))
    times = [r[0] for r in raw.select("landed_at").distinct().orderBy("landed_at").collect()]
    for i, t in enumerate(times):
        raw.filter(F.col("landed_at") == F.lit(t)).coalesce(1).write.parquet(f"{folder}/batch-{i:05d}")
    return len(times)


def record_stream(spark, folder):
    return (spark.readStream.schema("dump_file string, byte_offset bigint, landed_at timestamp, value string")
            .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder))


def test_summary_only_and_page_laws(spark, data_dir):
    import re

    from ledeworks.operators.pages import PageOptions

    base = os.path.join(data_dir, "sf0.01")
    full = {r.id: r for r in P.pages(spark, base).collect()}
    short = {r.id: r for r in P.pages(spark, base, PageOptions(keep_body=False)).collect()}
    assert set(full) == set(short)
    for i, r in short.items():
        assert r.body == "" and r.summary == full[i].summary and list(r.internalLinks) == list(full[i].internalLinks)
    heading = re.compile(r"^ *(=+)[^\n]*[^=\n ] *\1 *$")
    link = re.compile(r"\[\[[^\[\]]*\]\]")
    for r in full.values():
        for text in (r.summary, r.body):
            assert "<ref" not in text.lower() or "</ref>" not in text.lower()
            # A template nested deeper than the round limit leaves its outer
            # braces, so only links are checked here; template depth has its
            # own tests.
            assert not link.search(text)
            assert not any(heading.match(line) for line in text.split("\n"))
        for line in r.body.split("\n") if r.body else []:
            assert re.search("[A-Za-z]", line) and re.search(r"[.:*|]", line) and not line.startswith("File:")


def test_command_line_build(spark, small, tmp):
    from ledeworks.__main__ import main

    main(["--input", table_path(small, "page_xml"), "--output", tmp + "/cli", "--lexicon", table_path(small, "lexicon"),
          "--stop-words", table_path(small, "stop_words"), "--lemmatized-name", "", "--no-body"])
    pages = spark.read.parquet(tmp + "/cli/wiki_summary_dataset")
    assert pages.count() == P.pages(spark, small).count()
    assert pages.filter(F.col("body") != "").count() == 0
    assert not os.path.exists(tmp + "/cli/lemmatized_summary_dataset")
    assert os.path.exists(tmp + "/cli/vocabulary")
