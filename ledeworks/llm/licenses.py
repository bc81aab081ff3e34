"""License scans: which paragraphs of a text are license notices.

A paragraph is read in short overlapping spans, so text around a notice does
not hide it.  A sparse logistic regression over words and word pairs names the
license family of a span.  It is trained when first used, on the notices below
with words dropped at random and prose around them, against other sentences
about licenses, and its probabilities are calibrated on notices held back.  A
prediction counts only if the span also has enough of the wording of one of the
family's notices, or of a part of a long one.  The fitted weights become a
constant of the plan, so a scan is one projection of built-in functions.
"""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledeworks.llm.literals import LookupTable, bind
from ledeworks.sources.tables import read_table

NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license", "SPDX-License-Identifier: MIT",
            'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
            "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
            'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, '
            "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
            "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
            "IN THE SOFTWARE."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0",
                   "You may not use this file except in compliance with the License. You may obtain a copy of the Apache License",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
                   "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
                   '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language '
                   "governing permissions and limitations under the License."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-or-later", "SPDX-License-Identifier: GPL-2.0-only",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
            "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
            "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY "
            "or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
            "You should have received a copy of the GNU General Public License along with this program. If not, see <https://www.gnu.org/licenses/>."],
    "LGPL": ["This work is licensed under the GNU Lesser General Public License, version 3.", "SPDX-License-Identifier: LGPL-2.1-or-later",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
             "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
             "You should have received a copy of the GNU Lesser General Public License along with this library."],
    "AGPL": ["This work is licensed under the GNU Affero General Public License, version 3.", "SPDX-License-Identifier: AGPL-3.0-or-later",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
             "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
             "You should have received a copy of the GNU Affero General Public License along with this program."],
    "ISC": ["Licensed under the ISC License.", "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."],
    "EPL-2.0": ["Licensed under the Eclipse Public License, version 2.0.", "SPDX-License-Identifier: EPL-2.0",
                "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
                "which is available at https://www.eclipse.org/legal/epl-2.0/"],
    "BSD": ["Released under the BSD License.", "Licensed under the 3-clause BSD license", "SPDX-License-Identifier: BSD-3-Clause",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
            "in the documentation and/or other materials provided with the distribution.",
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
            "without specific prior written permission.",
            'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, '
            "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS "
            "BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
            "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
            "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
                "You can obtain one at https://mozilla.org/MPL/2.0/."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "Available under the Creative Commons Attribution-ShareAlike License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-ND": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "public domain": ["This is free and unencumbered software released into the public domain.", "This work is in the public domain.",
                      "The author has placed this work in the public domain."],
    "CC0": ["Released under the CC0 1.0 license.", "To the extent possible under law, the author has waived all copyright and dedicated this work to the public domain"],
    "proprietary": ["All rights reserved.", "Copyright 2020 the authors. All rights reserved.", "No part of this work may be copied without written permission"],
}
UNKNOWN = [
    "Drivers must renew their license every five years.", "The pilot lost his license after the accident.", "She asked for permission to leave the room.",
    "Copyright law differs from country to country.", "The warranty covers parts and labour for two years.", "A fishing license is sold at the public office.",
    "The new version of the software was released in May.", "He reserved all the rooms with a view of the lake.", "They use this work to copy the general terms of the public.",
    "The commons were open to the public without permission.", "The license plate was found under the car.", "Free software is a matter of liberty, not price.",
    "Visitors may obtain a copy of the rules at the office.", "The permit is subject to the terms of the agreement between the city and the company.",
    "Permission to cross the land was granted to any farmer, free of charge.", "All the rights to the film were sold to a publisher.",
    "Records in the public domain are kept by the city archive.", "The letter was sent by the author, cc by mistake to the whole office.",
]
SPAN, PART = 24, 12  # words of a text's spans, and of the parts of a long notice
ANCHORS = r"(?i)licen[sc]e|copyright|copied|permi|redistribut|reserved|public domain|cc[ -](?:by|0)|cc0|creative commons"
FAMILIES = [*NOTICES, "unknown"]


def word_list(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def word_grams(words: list[str]) -> list[str]:
    """Distinct words and pairs of neighbours."""
    return sorted({*words, *map(" ".join, zip(words, words[1:]))})


def cut(words: list[str], size: int) -> list[list[str]]:
    """Runs of up to ``size`` words, each starting half a run after the last."""
    return [words[i : i + size] for i in range(0, max(1, len(words) - size // 2), size // 2)]


@cache
def train(copies: int = 60, steps: int = 400) -> tuple[LookupTable, list[float]]:
    """Weights of each known word or pair, and of each family alone."""
    random = np.random.default_rng(7)
    spans = [(k, s) for k, f in enumerate(FAMILIES) for t in NOTICES.get(f, UNKNOWN) for s in cut(word_list(t), SPAN)]
    assert all(re.search(ANCHORS, t) for f in NOTICES for t in NOTICES[f])
    prose = [word_list(t) for t in UNKNOWN]
    terms = {g: i for i, g in enumerate(sorted({g for _, s in spans for g in word_grams(s)}))}
    x, families = np.zeros((len(spans) * copies, len(terms)), np.float32), np.repeat([k for k, _ in spans], copies)
    for n, row in enumerate(x):
        words = spans[n // copies][1]
        if n % copies:
            words = [w for w in words if random.random() > 0.15]
        if n % 2:
            before, after = (prose[i] for i in random.integers(len(prose), size=2))
            words = [*before, *words, *after][: max(SPAN, len(before) + len(words))]
        row[[terms[g] for g in word_grams(words) if g in terms]] = 1
    y = np.eye(len(FAMILIES), dtype=np.float32)[families]
    held = np.arange(len(x)) % 5 == 4
    weights, bias = np.zeros((len(terms), len(FAMILIES)), np.float32), np.zeros(len(FAMILIES), np.float32)
    bias[-1] = 1.0  # without evidence a paragraph is unknown

    def chances(rows: np.ndarray, heat: float = 1.0) -> np.ndarray:
        odds = (rows @ weights + bias) / np.float32(heat)
        odds = np.exp(odds - odds.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    learned, right = x[~held], y[~held]
    for _ in range(steps):
        weights -= 2.0 * (learned.T @ (chances(learned) - right) / len(learned) + 1e-4 * weights)
    loss = lambda heat: -np.log((chances(x[held], heat) * y[held]).sum(1) + 1e-12).mean()
    heat = min(np.geomspace(0.25, 4, 25), key=loss)
    entries = [{"key": g, "weights": (weights[i] / heat).astype(float).round(4).tolist()} for g, i in terms.items()]
    return LookupTable(entries, "weights:array<double>"), (bias / heat).astype(float).round(4).tolist()


def classify(paragraph: Column) -> Column:
    """Array of confidence, similarity and family, for each span with a word
    that license notices have.  Similarity compares the span with the family's
    closest notice, or part of one: the share of the notice's word pairs that
    the span has, or that of the span's words and pairs that the notice has."""
    table, bias = train()
    part = lambda words: {"grams": word_grams(words), "pairs": len(set(zip(words, words[1:])))}
    parts = [[part(p) for t in NOTICES.get(f, []) for p in cut(word_list(t), PART)] for f in FAMILIES]
    notices = F.from_json(F.lit(json.dumps(parts)), "array<array<struct<grams:array<string>,pairs:int>>>")
    words = F.filter(F.split(F.lower(paragraph), "[^a-z0-9]+"), lambda w: w != "")
    starts = lambda w: F.sequence(F.lit(0), F.greatest(F.size(w) - SPAN // 2 - 1, F.lit(0)), F.lit(SPAN // 2))
    spans = bind(words, lambda w: F.transform(starts(w), lambda i: F.slice(w, i + 1, SPAN)))
    pairs = lambda w: F.array_distinct(F.transform(F.slice(w, 2, SPAN), lambda x, i: F.concat_ws(" ", F.get(w, i), x)))

    def judged(grams: Column, pairs: Column) -> Column:
        known = F.flatten(F.transform(grams, lambda g: table[g]))
        shared = lambda part: F.greatest(
            F.size(F.array_intersect(pairs, part["grams"])) / part["pairs"], F.size(F.array_intersect(grams, part["grams"])) / F.size(grams))
        return bind(bind(known, odds), lambda o: bind(F.array_max(o), lambda top: F.struct(
            (1 / F.aggregate(o, F.lit(0.0), lambda a, b: a + F.exp(b["odds"] - top["odds"]))).alias("confidence"),
            F.coalesce(F.array_max(F.transform(F.get(notices, top["at"]), shared)), F.lit(0.0)).alias("similarity"),
            top["family"].alias("family"))))

    def one(known: Column, k: int) -> Column:
        total = F.aggregate(known, F.lit(bias[k]), lambda a, e: a + F.get(e["weights"], F.lit(k)))
        return F.struct(total.alias("odds"), F.lit(k).alias("at"), F.lit(FAMILIES[k]).alias("family"))

    def odds(known: Column) -> Column:
        return F.array(*(one(known, k) for k in range(len(FAMILIES))))

    noticed = F.filter(spans, lambda s: F.concat_ws(" ", s).rlike(ANCHORS))
    return F.transform(noticed, lambda s: bind(pairs(s), lambda p: bind(F.concat(F.array_distinct(s), p), lambda g: judged(g, p))))


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_confidence: float = 0.5, least_similarity: float = 0.6) -> DataFrame:
    """One row per license notice: the id, paragraph (its number among the
    text's lines, from 1), family, confidence and similarity.

    Only paragraphs with a word that license notices have (``ANCHORS``) are
    classified; of several notices in one, the surest counts.  Null and empty
    texts have no notices; repeated rows each give theirs."""
    noticed = docs.where(F.col(text_column).rlike(ANCHORS)).select(F.col(id_column), F.posexplode(F.split(text_column, "\n")).alias("at", "line"))
    sure = lambda s: (s["family"] != "unknown") & (s["confidence"] >= least_confidence) & (s["similarity"] >= least_similarity)
    lines = noticed.where(F.col("line").rlike(ANCHORS))
    surest = F.slice(F.sort_array(F.filter(classify(F.col("line")), sure), asc=False), 1, 1)
    found = lines.select(id_column, (F.col("at") + 1).alias("paragraph"), F.inline(surest))
    return found.select(id_column, "paragraph", "family", "confidence", "similarity")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License notices in the documents."""
    return find_licenses(read_table(spark, base, "documents"))
