"""Line changes between revisions, and category totals, against plain
computations."""

import random
import re
from datetime import datetime

import pytest

from ledeworks.functions import linediff
from ledeworks.operators import categories, edits
from ledeworks.plans import changes, links, pages


def common_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b):
            row[j + 1] = before[j] + 1 if x == y else max(before[j + 1], row[j])
    return row[-1]


def applied(old, found):
    lines, out, at = old.split("\n"), [], 0
    for c in found:
        out += lines[at : c["line"]] + list(c["added"])
        at = c["line"] + len(c["removed"])
        assert lines[c["line"] : at] == list(c["removed"])
    return "\n".join(out + lines[at:])


def test_changes_are_smallest_and_apply():
    rng = random.Random(4)
    for _ in range(600):
        old, new = ("\n".join(rng.choice("abcd") for _ in range(rng.randint(0, 14))) for _ in range(2))
        found = linediff.line_changes(old, new)
        assert applied(old, found) == new
        a, b = old.split("\n"), new.split("\n")
        assert sum(len(c["removed"]) + len(c["added"]) for c in found) == len(a) + len(b) - 2 * common_length(a, b)
        a, b = list(map(ord, old)), list(map(ord, new))
        for bits in (1, 20, 1 << 20):  # also in many parts
            places = linediff.common_places(a, b, bits)
            assert len(places) == common_length(a, b) and all(a[i] == b[j] for i, j in places)
            assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(places, places[1:]))


def expected(rows):
    """(id, time, revision) -> revision before it, old and new text."""
    texts = {(r.id, r.rev_ts, r.rev_id): r.text or "" for r in rows}
    order = sorted(texts)
    return {b: (a[2], texts[a], texts[b]) for a, b in zip(order, order[1:]) if a[0] == b[0]}


def check_changes(got, want):
    assert len(got) == len(want)
    for r in got:
        before, old, new = want[r.id, r.rev_ts, r.rev_id]
        assert r.old_rev_id == before and applied(old, r.changes) == new
        assert (r.removed, r.added) == (sum(len(c.removed) for c in r.changes), sum(len(c.added) for c in r.changes))
        assert old != new or r.changes == []


def test_a_page_with_most_revisions_is_spread(spark):
    rng, day = random.Random(3), datetime(2024, 1, 1)
    rows = [(1, day.replace(minute=i % 60, hour=i // 60), i, "\n".join(rng.choices("abc", k=6))) for i in range(400)]
    rows += [(i, day, 7, "x") for i in range(2, 60)] + [(2, day, 8, None), (2, day, 8, None), (3, day, 5, "x\ny")] + rows[:50]
    revisions = spark.createDataFrame(rows, "id long, rev_ts timestamp, rev_id long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        check_changes(edits.revision_changes(revisions).collect(), expected(revisions.collect()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert edits.revision_changes(revisions.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_changes_of_the_dump(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    check_changes(changes.revision_changes(spark, base).collect(), expected(pages.page_fields(spark, base).collect()))


def key(name):
    k = re.sub(" {2,}", " ", name.replace("_", " ").strip(" "))
    return k[:1].upper() + k[1:]


def counted(rows):
    """Totals by a search from each category."""
    direct, lower, names = {}, {}, set()
    for r in rows:
        found = re.match(r"(?is) *category:(.*)\Z", r.title)
        stands = key(found[1]) if found else ""
        mine = {key(n) for n in re.findall(r"(?i)\[\[ *category *:([^\[\]\n|]*)(?:\|[^\[\]\n]*)?\]\]", r.text)} - {""}
        names |= mine | ({stands} - {""})
        meta = "disambiguation" in r.title.lower() or r.title.lower().startswith(("wikipedia:", "template:", "file:", "draft:", "help:"))
        for name in mine:
            if stands:
                lower.setdefault(name, set()).add(stands)
            if "\n==" in r.text and r.title and not meta and not found:
                direct.setdefault(name, set()).add(r.id)
    out = {}
    for name in names:
        seen, todo = {name}, [name]
        while todo:
            more = lower.get(todo.pop(), set()) - seen
            seen |= more
            todo += more
        out[name] = (len(direct.get(name, ())), len(set().union(*(direct.get(n, set()) for n in seen))), len(seen) - 1)
    return out


def totals(rows):
    return {r.category: (r.direct, r.articles, r.subcategories) for r in rows.collect()}


def test_category_loops_chains_and_odd_names(spark):
    link = lambda *names: "".join(f"[[Category:{n}]]" for n in names)
    rows = [(i, f"Category:c{i}", link(f"c{i + 1}")) for i in range(40)] + [(50 + i, f" category:ring {i}", link(f"Ring_{(i + 1) % 3}", "c20")) for i in range(3)]
    rows += [(100 + i, f"Article {i}", link(f"c{i}", f"c{i} ", "ring 1") + "\n== x ==") for i in range(9)]
    rows += [(200, "Self", "[[ category :own|key]] [[:Category:no]] [[Category:a[b]] [[Category: ]]\n== x"), (201, "Category:own", link("own")), (202, "Category:", link("c3") + "\n=="), (203, "Stub", link("only stubs"))]
    table = spark.createDataFrame(rows, "id long, title string, text string")
    got = totals(categories.category_totals(categories.page_categories(table)))
    assert got == counted(table.collect())
    assert got["C40"] == (0, 9, 43) and got["Own"] == (1, 1, 0) and got["Only stubs"] == (0, 0, 0)
    assert totals(categories.category_totals(categories.page_categories(table.where("false")))) == {}


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_category_totals_of_the_dump(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    assert totals(links.category_totals(spark, base)) == counted(pages._latest(spark, base).collect())
