"""Summaries made of whole sentences of the body: how close can they come?

Spark splits and tokenizes the texts; a small function then picks sentences of
one page.
"""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledeworks.functions.text import normalize, tokenize


def pick_sentences(summary: list[str], sentences: list[list[str]]) -> tuple[list[int], float | None]:
    """Numbers of the chosen sentences and their score (None if the summary has
    no tokens).

    The score is 2 * shared / (tokens of both).  The sentence that gives the
    highest score is added, the first on ties, as long as the score rises.  Each
    one adds a shared token, so there are no more rounds than tokens in the
    summary."""
    if not len(summary):
        return [], None
    names = {token: k for k, token in enumerate(dict.fromkeys(summary))}
    left = np.bincount([names[t] for t in summary])
    found = [(i, names[t], n) for i, s in enumerate(sentences) for t, n in Counter(s).items() if t in names]
    at, token, times = np.array(found, np.int64).reshape(-1, 3).T
    sizes = np.fromiter(map(len, sentences), np.int64, len(sentences))
    chosen, shared, total = [], 0, len(summary)
    while True:
        gain = np.bincount(at, np.minimum(times, left[token]), len(sizes)).astype(np.int64)
        gain[chosen] = 0
        scores = (shared + gain) / (total + sizes)
        near = np.flatnonzero((gain > 0) & (scores >= scores[gain > 0].max(initial=0) * (1 - 1e-12)))
        exact = lambda i: Fraction(int(shared + gain[i]), int(total + sizes[i]))
        best = max(near.tolist(), key=exact, default=None)
        if best is None or exact(best) <= Fraction(shared, total):
            return sorted(chosen), 2 * shared / total
        chosen.append(best)
        shared, total = int(shared + gain[best]), int(total + sizes[best])
        mine = at == best
        left[token[mine]] -= np.minimum(times[mine], left[token[mine]])


def extractive_summaries(pages: DataFrame) -> DataFrame:
    """For each page: id, sentences (numbers of the body's sentences that
    rebuild the summary best, from 0) and score.

    ``pages`` has id, summary and body; null texts are empty.  Sentences are
    the pieces between periods, empty ones counted."""
    tokens = lambda text: tokenize(normalize(text))
    body = F.split(F.coalesce("body", F.lit("")), r"\.", -1)

    @F.pandas_udf("sentences array<int>, score double")
    def picked(summaries: pd.Series, bodies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([pick_sentences(s, b) for s, b in zip(summaries, bodies)], columns=["sentences", "score"])

    found = pages.select("id", picked(tokens(F.col("summary")), F.transform(body, tokens)).alias("found"))
    return found.select("id", "found.sentences", "found.score")
