"""Redirects and article ranks against plain computations on the same pages."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledeworks.operators import links as link_ops
from ledeworks.operators import redirects
from ledeworks.plans import links, reports

PAGE = "id long, title string, text string, is_redirect boolean, redirect_title string"


def key(title):
    k = re.sub(" {2,}", " ", (title or "").replace("_", " ").strip(" "))
    return k[:1].upper() + k[1:]


def followed(pages):
    """id -> (target id, title, hops) by walking from each redirect."""
    names = {}
    for p in sorted(pages, key=lambda p: -p.id):
        names[key(p.title)] = p.id
    names.pop("", None)
    by_id, out = {p.id: p for p in pages}, {}
    for p in pages:
        at, seen = p, []
        while at is not None and at.is_redirect and at.id not in seen:
            seen.append(at.id)
            at = by_id.get(names.get(key((at.redirect_title or "").split("#")[0])))
        out[p.id] = (at.id, at.title, len(seen)) if at is not None and not at.is_redirect else (None, None, None)
    return {p.id: out[p.id] for p in pages if p.is_redirect}


def test_chains_loops_and_missing_targets(spark):
    redirect = lambda i, title, to: (i, title, "", True, to)
    rows = [redirect(i, f"chain {i}", f"Chain_{i + 1}#part") for i in range(1, 300)] + [(300, "Chain 300", "text", False, None)]
    rows += [redirect(400 + i, f"ring {i}", f"ring {(i + 1) % 5}") for i in range(5)] + [redirect(410, "into the ring", "ring 3")]
    rows += [redirect(420, "self", "Self"), redirect(421, "lost", "nowhere"), redirect(422, "none", None), redirect(423, "to lost", "lost"), redirect(424, "empty", " #x")]
    rows += [redirect(500 + i, f"popular {i}", "chain 300") for i in range(50)] + [(900, "chain  300", "a second page of that name", False, None)]
    pages = spark.createDataFrame(rows, PAGE)
    want = followed(pages.collect())
    assert want[1] == (300, "Chain 300", 299) and want[402][0] is None
    got = {r.id: (r.target_id, r.target_title, r.hops) for r in redirects.resolve_redirects(pages).collect()}
    assert got == want
    assert redirects.resolve_redirects(pages.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_redirects_of_the_dump(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    got = {r.id: (r.target_id, r.target_title, r.hops) for r in links.redirect_resolution(spark, base).collect()}
    assert got == followed(links._light_pages(spark, base).collect())


def solved(ids, pairs):
    """Ranks by solving the equations directly."""
    place, n = {i: k for k, i in enumerate(ids)}, len(ids)
    move = np.zeros((n, n))
    for a, b in pairs:
        move[place[b], place[a]] = 1
    out = move.sum(0)
    move = np.where(out > 0, move / np.maximum(out, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))))


def test_ranks_equal_the_solution(spark):
    rng = np.random.default_rng(2)
    ids = list(range(1, 121))
    # A long one-way chain, a popular page, a closed pair and pages without links.
    pairs = {(i, i + 1) for i in range(1, 40)} | {(i, 100) for i in range(30, 80)} | {(101, 102), (102, 101), (100, 101)}
    pairs |= {(int(a), int(b)) for a, b in rng.integers(1, 90, (60, 2)) if a != b}
    articles = spark.createDataFrame([(i, f"Page {i}") for i in ids], "id long, title string")
    edges = spark.createDataFrame(sorted(pairs), "source long, target long")
    want = solved(ids, pairs)
    rows = link_ops.rank_articles(articles, edges).collect()
    assert len(rows) == len(ids) and abs(sum(r.rank for r in rows) - 1) < 1e-3
    for r in rows:
        assert abs(r.rank - want[r.id]) < 1e-3 * want[r.id]
        assert (r.in_links, r.out_links) == (sum(b == r.id for _, b in pairs), sum(a == r.id for a, _ in pairs))
    assert link_ops.rank_articles(articles.where("false"), edges.where("false")).count() == 0


def test_ranks_of_the_dump(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    resolved = reports.link_resolution(spark, base).where("resolved_id is not null").collect()
    moved = {r.id: r.target_id for r in links.redirect_resolution(spark, base).collect()}
    ids = [r.id for r in links._light_pages(spark, base).where("is_article").select("id").collect()]
    pairs = {(r.id, moved.get(r.resolved_id, r.resolved_id)) for r in resolved}
    pairs = {(a, b) for a, b in pairs if a != b and b in set(ids)}
    assert len(pairs) > 100
    want, rows = solved(ids, pairs), links.article_rank(spark, base).collect()
    assert sorted(r.id for r in rows) == sorted(ids)
    assert all(abs(r.rank - want[r.id]) < 1e-3 * want[r.id] for r in rows)
    assert sum(r.in_links for r in rows) == sum(r.out_links for r in rows) == len(pairs)


def test_light_pages_keep_no_text(spark):
    rows = [(1, "A", "lead [[B]] [[B]] [[c|d]]\n== x ==\n", False, None), (2, "B", "stub [[A]]", False, None), (3, "Help:X", "[[A]]\n== x ==", False, None)]
    found = {r.id: (r.is_article, r.links) for r in link_ops.light_pages(spark.createDataFrame(rows, PAGE)).collect()}
    assert found == {1: (True, ["B"]), 2: (False, []), 3: (False, [])}
    assert "text" not in link_ops.light_pages(spark.createDataFrame(rows, PAGE).withColumn("x", F.lit(1))).columns
