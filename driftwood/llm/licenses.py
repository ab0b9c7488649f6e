"""Finding licence notices in documents and naming the licence family.

A paragraph is a line of the text. A multinomial logistic regression over its words and
word pairs gives each family a probability, and one to no licence at all. Only wording of
known notices counts, and only in favour of a licence, so prose around a notice does not
hide it. How sure it must be is set on the ordinary paragraphs of all documents. What it
then finds must also contain most of a known notice of that family, or consist mostly of
the family's wording.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.ngrams import hashed_words, joined_pairs
from driftwood.operators.barrier import evaluate_once
from driftwood.sources.tables import read_table



def named(*names: str) -> tuple[str, ...]:
    """The usual ways to put a work under a licence with one of these names."""
    return tuple(f"{start} {name}" for name in names for start in (
        "Licensed under the", "Released under the", "Distributed under the", "under the", "under the terms of the"))


# Notices by which each family is declared in files and pages, and the licence texts that are short enough to stand there whole.
NOTICES = {
    "apache": (
        *named("Apache License", "Apache License, Version 2.0", "Apache 2.0 License"),
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "See the License for the specific language governing permissions and limitations under the License.",
        "Apache License Version 2.0, January 2004",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        *named("BSD License", "BSD 3-Clause License", "BSD 2-Clause License"),
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
        "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "creative-commons": (
        *named("Creative Commons Attribution", "Creative Commons license"),
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "licensed under a Creative Commons",
        "Content is available under CC BY-SA 4.0.",
        "Released under the Creative Commons license CC BY 4.0.",
        "Licensed under CC BY",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "gpl": (
        *named("GNU General Public License", "GNU Lesser General Public License", "GNU Affero General Public License", "GPL"),
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "Licensed under the GNU General Public License, version 3 or later.",
        "Released under the GPL v3.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "mit": (
        *named("MIT License"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
        "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
        "SPDX-License-Identifier: MIT",
    ),
    "mozilla": (
        *named("Mozilla Public License", "Mozilla Public License 2.0", "MPL"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Released under the MPL 2.0.",
        "Mozilla Public License Version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        "Copyright 2024",
        "Copyright 2024. All rights reserved.",
        "Copyright. All rights reserved.",
        "All rights reserved.",
        "All rights reserved. No part may be reproduced without written permission.",
        "This document is confidential and proprietary.",
        "Unauthorized copying of this file is strictly prohibited.",
    ),
}
FAMILIES = ("", *NOTICES)  # class numbers; 0 is no licence

# A copyright line: its names and years are free, so it is read as "copyright year". An Act of a year is none.
COPYRIGHT_LINE = (r"(?:\b(?:Copyright|COPYRIGHT|copyright)\b|©|\([cC]\))(?!\s+(?:Act|Law)\b)"
                  r"(?:[\s,]+(?:\([cC]\)|©|by|and|of|the|&|\p{Lu}[\p{L}.&'’-]*)){0,12}[\s,]+(?:19|20)\d\d\b")
# Wording that ordinary paragraphs do not have.
DISTINCTIVE = (r"(?i)licen[cs]e|copyright|©|\(c\)|rights reserved|spdx|redistribut|hereby granted|merchantab|noninfring"
               r"|creative commons|public domain|\bcc[ -]by|\bl?gpl|proprietary|unauthori[sz]ed copying|written permission")

ORDINARY_DOCUMENTS = 500
LEAST_CONTAINED = 0.75
LEAST_SHARED = 0.5
QUANTILE = 0.999
BINS = 1000


class NoticeModel(NamedTuple):
    """The weights that are not zero, and the wording of known notices."""

    places: list[int]  # for every hash of a word or pair, modulo the length, its place in the weights; 0 if it has none
    hashes: list[int]  # for every place the full hash
    weights: list[list[float]]  # for every class
    intercepts: list[float]
    wording: dict[str, list[list[int]]]  # for every family the hashed word pairs of each of its notices


def with_terms(texts: DataFrame) -> DataFrame:
    """Add the hashed word ``pairs`` of ``text`` and its ``terms``: the hashes of words and pairs.

    Case and punctuation do not count, nor do the names and years of a copyright line.
    """
    plain = F.regexp_replace("text", COPYRIGHT_LINE, " copyright year ")
    words = F.array_remove(F.split(F.lower(plain), r"[^\p{L}\p{N}]+"), "")
    return texts.withColumn("__words", hashed_words(words)).withColumn("pairs", joined_pairs("__words", 1)) \
        .withColumn("terms", F.concat("__words", "pairs")).drop("__words")


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph`` (from 0) and its ``text`` for every line of every document."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))


def constant(values: list, kind: str) -> Column:
    """A list as one constant, however long."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def with_chances(texts: DataFrame, model: NoticeModel) -> DataFrame:
    """Replace ``terms`` by ``chances``, the probability of each class."""

    def place_of(term: Column) -> Column:
        return F.get(constant(model.places, "int"), F.pmod(term, F.lit(len(model.places))).cast("int"))

    own = F.filter("terms", lambda t: F.get(constant(model.hashes, "long"), place_of(t)) == t)
    known = F.transform(F.array_distinct(own), place_of)
    others = [c for c in texts.columns if c != "terms"]

    def margin(start: float, weights: list[float]) -> Column:
        return F.aggregate("__known", F.lit(start), lambda s, place: s + F.get(constant(weights, "double"), place))

    margins = F.array(*map(margin, model.intercepts, model.weights))
    powers = F.transform("__margins", lambda m: F.exp(m - F.array_max("__margins")))
    total = F.aggregate("__powers", F.lit(0.0), lambda s, p: s + p)
    return texts.select(*others, known.alias("__known")).select(*others, margins.alias("__margins")) \
        .select(*others, powers.alias("__powers")).select(*others, "__powers", total.alias("__total")) \
        .select(*others, F.transform("__powers", lambda p: p / F.col("__total")).alias("chances"))


def licence_chance() -> Column:
    """The probability that a text with ``chances`` is a notice of any family."""
    return 1 - F.get("chances", F.lit(0))


def has_notice(notices: list[list[int]]) -> Column:
    """Whether ``pairs`` has most of the pairs of one of these notices, or consists mostly of theirs."""
    pairs = F.array_distinct("pairs")

    def shared(wording: set[int]) -> Column:
        return F.size(F.array_intersect(pairs, constant(sorted(wording), "long")))

    found = (F.size(pairs) > 0) & (shared(set().union(*notices)) >= LEAST_SHARED * F.size(pairs))
    for notice in map(set, notices):
        found |= shared(notice) >= LEAST_CONTAINED * len(notice)
    return found


def fit_notices(notices: DataFrame, ordinary: DataFrame) -> NoticeModel:
    """Fit the classifier on ``terms`` of notices, with their ``label``, and of ordinary paragraphs."""
    wording: dict[str, list[list[int]]] = {family: [] for family in NOTICES}
    vocabulary = set()
    for notice in notices.collect():  # the rows of NOTICES
        wording[FAMILIES[int(notice["label"])]].append(notice["pairs"])
        vocabulary.update(notice["terms"])
    vocabulary = sorted(vocabulary)
    examples = notices.select("label", "terms", F.lit(5.0).alias("weight")) \
        .union(ordinary.select(F.lit(0.0), "terms", F.lit(0.1))).coalesce(1)  # a few thousand lines
    vectors = CountVectorizerModel.from_vocabulary([str(h) for h in vocabulary], inputCol="terms", outputCol="features") \
        .setBinary(True).transform(examples.withColumn("terms", F.col("terms").cast("array<string>")))
    shape = len(FAMILIES), len(vocabulary)
    most = np.full(shape, np.inf)
    most[0] = 0.0
    fitted = LogisticRegression(
        family="multinomial", regParam=0.002, maxIter=30, weightCol="weight", lowerBoundsOnCoefficients=Matrices.dense(*shape, [0.0] * most.size),
        upperBoundsOnCoefficients=Matrices.dense(*shape, most.ravel("F").tolist())).fit(vectors)
    weights = fitted.coefficientMatrix.toArray()
    used = weights.any(axis=0).nonzero()[0]
    hashes = [vocabulary[k] for k in used]
    size = next(n for n in count(16 * len(hashes) + 1, len(hashes) + 1) if len({h % n for h in hashes}) == len(hashes))
    places = [0] * size
    for place, h in enumerate(hashes, 1):
        places[h % size] = place
    return NoticeModel(places, [0, *hashes], [[0.0, *row] for row in weights[:, used].tolist()], fitted.interceptVector.toArray().tolist(), wording)


def least_chance(docs: DataFrame, model: NoticeModel) -> float:
    """The licence probability that all but one in a thousand ordinary paragraphs stay below, at least a half.

    Every paragraph of every document counts, unless it is likely a notice and has
    distinctive licence wording.
    """
    scored = evaluate_once(with_chances(with_terms(paragraphs(docs).where("length(text) > 0")), model).select("text", licence_chance().alias("chance")))
    ordinary = scored.where((F.col("chance") < 0.5) | ~F.col("text").rlike(DISTINCTIVE))
    step = F.least(F.floor(F.col("chance") * BINS), F.lit(BINS - 1)).alias("step")
    counts = sorted(ordinary.groupBy(step).count().collect())
    below, total = 0, sum(n for _, n in counts)
    for step, n in counts:
        below += n
        if below >= QUANTILE * total:
            return max(0.5, step / BINS)
    return 0.5


def learn_notices(docs: DataFrame, ordinary_documents: int = ORDINARY_DOCUMENTS) -> tuple[NoticeModel, float]:
    """The classifier, and the probability from which it is to be believed.

    The ordinary paragraphs to learn from come from at most ``ordinary_documents`` documents,
    chosen by a hash of their ids; those with distinctive licence wording are left out. The
    least probability is set on all documents.
    """
    rows = [F.struct(F.lit(float(FAMILIES.index(f))).alias("label"), F.lit(t).alias("text")) for f, texts in NOTICES.items() for t in texts]
    notices = with_terms(docs.sparkSession.range(1).select(F.inline(F.array(*rows))))
    some = docs.where("text is not null").orderBy(F.xxhash64("doc_id", "text")).limit(ordinary_documents)
    model = fit_notices(notices, with_terms(paragraphs(some).where(~F.col("text").rlike(DISTINCTIVE))))
    return model, least_chance(docs, model)


def find_notices(docs: DataFrame, model: NoticeModel, least: float) -> DataFrame:
    """``doc_id``, ``paragraph``, ``family``, ``probability`` and ``text`` of every licence notice.

    A null or empty text has none. Each row of a repeated document has its own.
    """
    scored = evaluate_once(with_chances(with_terms(paragraphs(docs).where("length(text) > 0")), model))
    licence = F.slice("chances", 2, len(NOTICES))
    family = F.element_at(F.array(*map(F.lit, NOTICES)), F.array_position(licence, F.array_max(licence)).cast("int"))
    likely = evaluate_once(scored.where(licence_chance() >= least).withColumn("family", family))
    confirmed = F.lit(False)
    for name, notices in model.wording.items():
        confirmed |= (F.col("family") == name) & has_notice(notices)
    return likely.where(confirmed).select("doc_id", "paragraph", "family", licence_chance().alias("probability"), "text")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, with the paragraph they stand in."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_notices(docs, *learn_notices(docs))
