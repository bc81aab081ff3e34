"""Refreshed datasets against full rebuilds, and the comparison of two states
against a plain one."""

import pytest
from pyspark.sql import functions as F

from ledeworks.functions.text import has_heading_marker
from ledeworks.operators.revisions import is_meta_title
from ledeworks.plans import build, changes, outputs, upkeep
from ledeworks.sources import records as rec
from ledeworks.sources.tables import raw_records, read_table


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_refresh_equals_a_full_build(spark, data_dir, folder, monkeypatch):
    base = f"{data_dir}/{folder}"
    raw = changes.mark_base_records(raw_records(spark, base), read_table(spark, base, "dump_files"))
    full, old, mid, new = (outputs.dataset_options(spark, base) for _ in range(4))
    build.build_dataset(spark, full, show=False)
    upkeep.start_dataset(spark, old, raw.where("in_base"))

    lemmatized = []
    whole = upkeep.lemmatize_pages
    monkeypatch.setattr(upkeep, "lemmatize_pages", lambda pages, *rest: lemmatized.append(pages) or whole(pages, *rest))
    # Two refreshes: one with half of the later records, one with all of them again.
    upkeep.refresh_dataset(spark, old, mid, raw.where("not in_base and byte_offset % 2 = 0"))
    upkeep.refresh_dataset(spark, mid, new, raw.where("not in_base"))
    for name in (full.pages_name, full.lemmatized_name):
        assert rows(spark.read.parquet(new.path(name))) == rows(spark.read.parquet(full.path(name)))
    lines = lambda o: [r[0] for r in spark.read.text(o.path(o.vocabulary_name)).collect()]
    assert lines(new) == lines(full) != lines(old)

    # Pages that kept their revision were not lemmatized again.
    keys = spark.read.parquet(old.path(upkeep.KEYS)).intersect(spark.read.parquet(mid.path(upkeep.KEYS)))
    assert keys.count() > 0 and lemmatized[0].join(keys, "id", "left_semi").count() == 0
    # A refresh without news changes nothing.
    same = outputs.dataset_options(spark, base)
    upkeep.refresh_dataset(spark, new, same, raw)
    assert lemmatized[-1].count() == 0 and lines(same) == lines(new)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_changes_equal_a_plain_comparison(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    full = {r.file_name for r in read_table(spark, base, "dump_files").where("kind = 'articles'").collect()}
    article = has_heading_marker(F.col("text")) & (F.col("title") != "") & ~is_meta_title(F.col("title"))
    states = {}, {}
    for r in rec.page_fields(rec.parse_records(raw_records(spark, base))).withColumn("article", article).collect():
        for state in states if r.dump_file in full else states[1:]:
            if r.id not in state or (r.rev_ts, r.rev_id) > (state[r.id].rev_ts, state[r.id].rev_id):
                state[r.id] = r
    old, new = ({i: r for i, r in s.items() if r.article} for s in states)
    want = []
    for i in old.keys() | new.keys():
        a, b = old.get(i), new.get(i)
        if a and b and (a.title, a.text) == (b.title, b.text):
            continue
        change = "added" if not a else "removed" if not b else "renamed" if a.title != b.title else "edited"
        want.append((i, change, a and a.title, b and b.title, a and a.rev_id, b and b.rev_id))
    got = changes.dataset_changes(spark, base).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    count = lambda change: sum(r.change == change for r in got)
    assert count("added") - count("removed") == len(new) - len(old)


@pytest.mark.parametrize("stop", ["before any file", "between two files", "before the marker"])
def test_a_stopped_move_is_finished(spark, small, monkeypatch, stop):
    """Storage without folder renames moves one file after the other."""
    options = outputs.dataset_options(spark, small)
    move, mark, moved = build.ss.move_file, build.ss.write_small_file, []

    def one_file(spark, source, target):
        if stop == "before any file" or stop == "between two files" and moved:
            raise ConnectionError("made up for the test")
        moved.append(target)
        return move(spark, source, target)

    def marker(spark, path, content):
        if stop == "before the marker" and path.endswith("/" + build.MANIFEST):
            raise ConnectionError("made up for the test")
        return mark(spark, path, content)

    monkeypatch.setattr(build.ss, "rename", lambda *_: False)
    monkeypatch.setattr(build.ss, "move_file", one_file)
    monkeypatch.setattr(build.ss, "write_small_file", marker)
    with pytest.raises(ConnectionError):
        build.build_dataset(spark, options, show=False)
    monkeypatch.undo()
    built = []
    report = build.build_dataset(spark, options, resume=True, show=False, on_output_done=lambda kind, _: built.append(kind)).report
    assert built == ["lemmatized", "vocabulary"]  # the pages were complete, only not in place
    full = outputs.dataset_options(spark, small)
    want = build.build_dataset(spark, full, show=False).report
    assert [(r.output, r.row_count) for r in report.collect()] == [(r.output, r.row_count) for r in want.collect()]
    assert rows(spark.read.parquet(options.path(options.pages_name))) == rows(spark.read.parquet(full.path(full.pages_name)))
