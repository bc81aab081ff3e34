"""Record parsing, revisions and page rules against pandas and ElementTree
computations over the odd-rows table, and the golden dump end to end."""

import os
import re
import xml.etree.ElementTree as ET
from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledeworks.operators import revisions as rev_ops
from ledeworks.plans import pages as P
from ledeworks.plans import reports as R
from ledeworks.sources import records as rec
from ledeworks.sources.dump import scan_dump
from ledeworks.sources.tables import raw_records


def reference_parse(value):
    """(reason, fields) for one raw value, straight from the rules."""
    if value is None:
        return "null", None
    try:
        root = ET.fromstring(value)
    except ET.ParseError:
        return "malformed", None
    if root.tag != "page" or not value.lstrip().startswith("<page"):
        return "malformed", None
    pid = root.findtext("id")
    if pid is None or not re.fullmatch(r"[+-]?[0-9]+", pid) or not -(2**63) <= int(pid) < 2**63:
        return "bad_id", None
    rev = root.find("revision")
    title = root.findtext("title")
    if rev is None or title is None or rev.find("text") is None or rev.findtext("timestamp") is None:
        return "malformed", None
    rid = rev.findtext("id")
    if rid is None or not re.fullmatch(r"[+-]?[0-9]+", rid):
        return "malformed", None
    ts = datetime.strptime(rev.findtext("timestamp"), "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
    return None, dict(id=int(pid), title=title, rev_id=int(rid), rev_ts=ts, text=rev.find("text").text or "")


@pytest.fixture(scope="module")
def odd_raw(odd):
    return pd.read_parquet(os.path.join(odd, "page_xml.parquet"))


@pytest.fixture(scope="module")
def expected(odd_raw):
    rows, bad = [], {}
    distinct = odd_raw.drop_duplicates(["dump_file", "byte_offset"])
    for r in distinct.itertuples():
        reason, f = reference_parse(r.value)
        if reason:
            bad[(r.dump_file, r.byte_offset)] = reason
        else:
            rows.append(dict(dump_file=r.dump_file, byte_offset=r.byte_offset, **f))
    return pd.DataFrame(rows), bad


def test_page_fields_and_bad_records(spark, odd, expected):
    fields, bad = expected
    got = P.page_fields(spark, odd).toPandas()
    assert len(got) == len(fields)
    merged = got.merge(fields, on=["dump_file", "byte_offset"], suffixes=("", "_e"))
    assert len(merged) == len(fields)
    for c in ("id", "title", "rev_id", "text"):
        assert (merged[c] == merged[c + "_e"]).all(), c
    got_bad = {(r.dump_file, r.byte_offset): r.reason for r in P.bad_records(spark, odd).collect()}
    assert got_bad == bad


def test_current_revisions(spark, odd, expected):
    fields, _ = expected
    fields = fields.sort_values(["id", "rev_ts", "rev_id"])
    best = fields.groupby("id").tail(1).set_index("id")
    counts = fields.groupby("id").size()
    got = P.current_revisions(spark, odd).toPandas().set_index("id")
    assert set(got.index) == set(best.index)
    assert (got.loc[best.index, "rev_id"] == best["rev_id"]).all()
    assert (got.loc[counts.index, "n_records"] == counts).all()


def test_filter_report_sums_to_rows(spark, odd, odd_raw):
    rep = {r.reason: r.records for r in R.filter_report(spark, odd).collect()}
    assert set(rep) == set(R.FILTER_REASONS)
    assert sum(rep.values()) == len(odd_raw)
    assert rep["repeated_row"] == len(odd_raw) - len(odd_raw.drop_duplicates(["dump_file", "byte_offset"]))


def test_dump_file_audit(spark, odd, odd_raw, expected):
    _, bad = expected
    audit = R.dump_file_audit(spark, odd).toPandas().set_index("file_name")
    for name, g in odd_raw.groupby("dump_file"):
        d = g.drop_duplicates(["dump_file", "byte_offset"])
        row = audit.loc[name]
        assert row["rows"] == len(g) and row["records"] == len(d)
        assert row["bad_records"] == sum(1 for k in bad if k[0] == name)
        assert row["truncated"] == int((d.value.notna() & ~d.value.fillna("").str.endswith("</page>")).sum())
        assert row["landed"]


def test_internal_links_reference(spark, odd, expected):
    fields, _ = expected
    current = fields.sort_values(["id", "rev_ts", "rev_id"]).groupby("id").tail(1)
    link = re.compile(r"\[\[([A-Za-z0-9_ \t\n\x0b\f\r]+)\]\]")
    want = {r.id: sorted(set(link.findall(r.text))) for r in current.itertuples()}
    got = {r.id: list(r.internalLinks) for r in P.internal_links(spark, odd).collect()}
    assert got == want


def test_meta_and_sections(spark, odd, expected):
    fields, _ = expected
    current = fields.sort_values(["id", "rev_ts", "rev_id"]).groupby("id").tail(1)
    low = current.title.str.lower()
    meta = low.str.contains("disambiguation") | low.str.startswith(("wikipedia:", "template:", "file:", "draft:", "help:"))
    assert {r.id for r in P.meta_article_filter(spark, odd).collect()} == set(current.id[~meta])
    sect = current.text.str.contains("\n==", regex=False)
    assert {r.id for r in P.sectioned_page_filter(spark, odd).collect()} == set(current.id[sect])
    split = P.lead_body_split(spark, odd).toPandas()
    joined = split.merge(current, on="id")
    assert ((joined.lead + joined.rest) == joined.text).all()


# A small dump made up for the test: two articles, a redirect, a help page,
# a stub and a record with a bad id.
GOLDEN = """<mediawiki>
<siteinfo><sitename>Test</sitename></siteinfo>
<page><title>Cat</title><id>1</id><revision><id>901</id><timestamp>2020-01-01T00:00:00Z</timestamp><comment>[[Edit note]]</comment><text xml:space="preserve">{{Infobox|k={{v}}}}The '''cat''' is a small [[mammal]].&lt;ref&gt;Smith&lt;/ref&gt;
== History ==
Cats lived in [[Ancient Egypt|Egypt]] for 3000 years.
=== Range ===
They hunt [[mice]] at night.
== References ==
See [[Felidae]].</text></revision></page>
<page><title>Kitty</title><id>2</id><revision><id>902</id><timestamp>2020-01-01T00:00:00Z</timestamp><text xml:space="preserve">#REDIRECT [[Cat]]</text></revision></page>
<page><title>Help:Cats</title><id>3</id><revision><id>903</id><timestamp>2020-01-01T00:00:00Z</timestamp><text xml:space="preserve">Lead.
== A ==
Body.</text></revision></page>
<page><title>No lead</title><id>4</id><revision><id>904</id><timestamp>2020-01-01T00:00:00Z</timestamp><text xml:space="preserve">{{Stub}}
== A ==
Body.</text></revision></page>
<page><title>Category:Salt &amp; pepper</title><id>5</id><revision><id>905</id><timestamp>2020-01-01T00:00:00Z</timestamp><text xml:space="preserve">Small spice.
== Only a heading ==</text></revision></page>
<page><title>Bad id</title><id>x</id><revision><id>906</id><timestamp>2020-01-01T00:00:00Z</timestamp><text xml:space="preserve">Lead.
== A ==
Body.</text></revision></page>
</mediawiki>
"""

GOLDEN_PAGES = {
    1: ("Cat", "The cat is a small mammal.", "Cats lived in Egypt for 3000 years.\nThey hunt mice at night.",
        ["Felidae", "mammal", "mice"]),
    5: ("Category:Salt & pepper", "Small spice.", "", []),
}


def golden_dump(folder, compress=False):
    import bz2

    os.makedirs(folder, exist_ok=True)
    if compress:
        with open(os.path.join(folder, "golden.xml.bz2"), "wb") as f:
            f.write(bz2.compress(GOLDEN.encode("utf-8")))
    else:
        with open(os.path.join(folder, "golden.xml"), "w", encoding="utf-8") as f:
            f.write(GOLDEN)
    return folder


@pytest.mark.parametrize("compress", [False, True])
def test_golden_dump_pages(spark, tmp, compress):
    from ledeworks.operators import pages as page_ops

    folder = golden_dump(tmp + "/dump", compress)
    raw = scan_dump(spark, folder, keep_truncated=True).select(
        "dump_file", F.lit(None).cast("bigint").alias("byte_offset"), F.lit(None).cast("timestamp").alias("landed_at"), "value")
    assert raw.count() == 6
    parsed = rec.parse_records(raw)
    assert {r.bad_reason for r in parsed.collect()} == {None, "bad_id"}
    latest = rev_ops.latest_by_page(rec.page_fields(parsed), ("id", "title", "text"))
    got = {r.id: (r.title, r.summary, r.body, list(r.internalLinks)) for r in page_ops.build_pages(latest).collect()}
    assert got == GOLDEN_PAGES


def test_scan_splits_without_loss(spark, tmp):
    from ledeworks.sources.dump import PAGE_START

    pages = [f"<page><title>T{i}</title><id>{i}</id><revision><text>{'x' * (i % 97)}\n</text></revision></page>"
             for i in range(3000)]
    folder = tmp + "/many"
    os.makedirs(folder)
    with open(folder + "/d.xml", "w") as f:
        f.write("<mediawiki>\n  " + "\n  ".join(pages) + "\n</mediawiki>\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = scan_dump(spark, folder)
        assert df.rdd.getNumPartitions() > 4
        assert sorted(r.value for r in df.collect()) == sorted(pages)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert PAGE_START == "<page>"


def test_namespace_check(spark, odd, expected):
    fields, _ = expected
    ns = pd.read_parquet(os.path.join(odd, "namespaces.parquet"))
    keys = {}
    for r in ns.itertuples():
        for n in (r.name, r.canonical):
            k = n.replace("_", " ").strip(" ").lower()
            if k:
                keys[k] = r.ns_id
    current = fields.sort_values(["id", "rev_ts", "rev_id"]).groupby("id").tail(1)
    raw = pd.read_parquet(os.path.join(odd, "page_xml.parquet")).drop_duplicates(["dump_file", "byte_offset"])
    ns_of = {}
    for r in raw.itertuples():
        reason, f = reference_parse(r.value)
        if not reason:
            el = ET.fromstring(r.value).findtext("ns")
            ns_of[(r.dump_file, r.byte_offset)] = int(el) if el is not None and el.strip().lstrip("-").isdigit() else None
    want = set()
    for r in current.itertuples():
        m = re.match(r"^([^:]*):", r.title)
        implied = keys.get(m.group(1).replace("_", " ").strip(" ").lower(), 0) if m else 0
        if ns_of[(r.dump_file, r.byte_offset)] != implied:
            want.add(r.id)
    assert {r.id for r in R.namespace_check(spark, odd).collect()} == want


def test_quarantine_is_written_and_counted(spark, odd, tmp):
    raw = raw_records(spark, odd)
    counts = rec.write_quarantine(raw, tmp + "/quarantine")
    rows = spark.read.parquet(tmp + "/quarantine").collect()
    want = rec.bad_records(rec.parse_records(rec.dedup_records(raw), keep_value=True)).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, want)) and len(rows) > 2
    assert counts == {reason: sum(r.reason == reason for r in rows) for reason in ("null", "bad_id", "malformed")}
