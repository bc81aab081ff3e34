"""Collocations against a plain count of all phrases."""

import collections
import random
import re

from ledeworks.llm import collocations

WORDS = "the of and Éa new york city big apple x1 state".split()


def plain(rows, least, most, covered=80):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for language, text in rows:
        language = language if language is not None else "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^\x20\x09]+", piece)
            total[language] += len(w)
            for size in range(1, 5):
                counts[language].update(tuple(w[i : i + size]) for i in range(len(w) - size + 1))
    out = []
    for language, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in phrases.items():
            longer = [n for q, n in phrases.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if any(100 * n >= covered * a for n in longer):
                continue
            score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(language, i + 1, p.decode(), -a, l, r, total[language], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:most])]
    return sorted(out)


def made_up():
    rng = random.Random(4)
    rows = [(None, None), ("en", ""), ("en", " \t"), ("en", "en en en. " * 40), (None, "New York. new york\nnew\tyork!"), ("", "a b " * 50), ("de", "Big apple " * 3000)]
    for _ in range(300):
        text = []
        for _ in range(rng.randint(1, 40)):
            text += rng.choice([["new", "York"], ["big", "apple"], ["of", "the", "city"], [rng.choice(WORDS)], ["rare%d" % rng.randrange(10**6)], ["state,"], ["end.\n"]])
        rows.append((rng.choice(["en", "en", "fr", None]), " ".join(text)))
    return rows + rows[-5:]


def test_collocations_equal_plain_counts(spark, odd, monkeypatch):
    rows = made_up()
    docs = spark.createDataFrame([(l, t, "extra", 1) for l, t in rows], "lang string, text string, word string, n int")
    found = lambda docs, **options: sorted(tuple(r) for r in collocations.mine_collocations(docs, **options).collect())
    want = plain(rows, 30, 2000)
    assert len(want) > 40 and found(docs) == want
    assert found(docs, most=7) == plain(rows, 30, 7)
    # Also with frequent words and pairs spread over many buckets.
    monkeypatch.setattr(collocations, "BUCKET", 200)
    monkeypatch.setattr(collocations, "LOCAL", 20)
    assert found(docs) == want
    assert found(docs.where("false")) == []
    table = spark.read.parquet(f"{odd}/documents.parquet")
    assert found(table) == plain([(r.lang, r.text) for r in table.collect()], 30, 2000)
