"""Telling the language of a text: first its family, then the language within the family.

Both steps use linear support vector machines, one for each pair of classes, on how
often short runs of letters occur. Languages of one family share much of their
spelling, and a machine that has only ever seen two of them learns just what sets those
two apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.token_counts import slices
from driftwood.sources.tables import read_table

UNKNOWN = "und"

# ISO 639-1 codes by language family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb", "yi"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "mk", "sr", "hr", "sl", "bs"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tk"),
    "uralic": ("fi", "et", "hu"),
    "indo-aryan": ("hi", "bn", "ur", "mr", "gu", "pa", "ne"),
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}

BUCKETS = 1 << 12
SAMPLE_PER_LANGUAGE = 500
_CHUNK = 1 << 20
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def letter_runs(text: str) -> np.ndarray:
    """A unit vector of the square roots of how often each hashed run of 2 or 3 bytes occurs."""
    counts = np.zeros(BUCKETS)
    for start in range(0, len(text) or 1, _CHUNK):
        words = text[start : start + _CHUNK].lower().encode(errors="replace").translate(_LETTERS).split()
        x = np.frombuffer(b" %b " % b" ".join(words), np.uint8).astype(np.uint32)
        pairs = x[:-1] << 8 | x[1:]
        for runs in (pairs, pairs[:-1] << 8 | x[2:] | np.uint32(1 << 24)):
            counts += np.bincount(runs * np.uint32(2654435761) >> np.uint32(20), minlength=BUCKETS)
    weights = np.sqrt(counts)
    return (weights / (np.linalg.norm(weights) or 1)).astype(np.float32)


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights, the last one constant, of a linear support vector machine with squared hinge loss.

    y is 1 or -1. Both classes weigh the same however many rows they have.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for k in range(steps):  # accelerated gradient descent; rows have length sqrt(2)
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - (penalty * ahead - 2 * x.T @ (share * y * slack)) / (4 + penalty)
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


class LanguageModel:
    """One machine for each pair of families, and for each pair of languages in a family."""

    def __init__(self, x: np.ndarray, languages: list[str]):
        names = np.array(languages)
        families = np.array([_FAMILY_OF.get(code, code) for code in languages])
        self.families = sorted(set(families))
        self.members = {f: sorted(set(names[families == f])) for f in self.families}
        self.machines = {}
        for labels, classes in [(families, self.families), *((names, m) for m in self.members.values())]:
            for a, b in combinations(classes, 2):
                rows = (labels == a) | (labels == b)
                self.machines[a, b] = fit_machine(x[rows], np.where(labels[rows] == a, 1, -1).astype(x.dtype))

    def choose(self, x: np.ndarray, classes: list[str]) -> tuple[str, float]:
        """The class that wins most of its pairs, then by margins, and how sure its closest pair is."""
        margins = {c: [] for c in classes}
        for a, b in combinations(classes, 2):
            w = self.machines[a, b]
            margin = float(x @ w[:-1] + w[-1])
            margins[a].append(margin)
            margins[b].append(-margin)
        best = max(classes, key=lambda c: (sum(m > 0 for m in margins[c]), sum(margins[c])))
        return best, 1 / (1 + np.exp(-4 * min(margins[best], default=np.inf)))

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.families or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        x = letter_runs(text)
        family, sure = self.choose(x, self.families)
        language, surer = self.choose(x, self.members[family])
        return language, float(sure * surer)


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``per_language`` documents of each language, chosen by a hash of ``doc_id``.

    Rows without an id, a text or a ``lang`` teach nothing. The sample bounds what the
    driver gets: one vector of ``BUCKETS`` numbers for each of its documents.
    """
    usable = labelled.where("doc_id is not null and text is not null and lang is not null").select("doc_id", "text", "lang")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    counts = {r.lang: r.n for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageModel(np.zeros((0, BUCKETS), np.float32), [])
    near = F.lit(False)
    for lang, n in sorted(counts.items()):  # somewhat more than needed, so that few rows are ranked
        near |= (F.col("lang") == lang) & (chance < 1.3 * per_language / n)
    first = Window.partitionBy("lang").orderBy(chance, "doc_id", "text")
    sample = usable.where(near).withColumn("place", F.row_number().over(first)).where(F.col("place") <= per_language)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [letter_runs(text).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], names=["lang", "x"])

    rows = sorted((r.lang, bytes(r.x)) for r in sample.select("lang", "text").mapInArrow(vectors, "lang string, x binary").collect())
    return LanguageModel(np.stack([np.frombuffer(x, np.float32) for _, x in rows]), [lang for lang, _ in rows])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document, from its text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every text when
    the model has learned no language.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few weights per pair of languages

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [shared.value.predict(text) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([x for x, _ in found], pa.string()),
                     pa.array([x for _, x in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = predict_languages(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_known(docs: DataFrame, model: LanguageModel, languages: frozenset[str] | None = None) -> DataFrame:
    """The rows of ``docs`` in one of ``languages``, by default in any that the model has learned.

    What counts is the language predicted for the text. It is also filled in where the
    column ``lang`` is null; the other columns, and labels that are there, stay as they are.
    A model that has learned no language rejects only texts that are null or have no letter.
    """
    names, shared = docs.columns, docs.sparkSession.sparkContext.broadcast(model)
    labelled = "lang" in names and docs.schema["lang"].dataType.simpleString() == "string"

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column(names.index("text")).to_pylist()
                if not shared.value.families:
                    yield part.filter(pa.array([any(map(str.isalpha, t or "")) for t in texts], pa.bool_()))
                    continue
                found = [shared.value.predict(t)[0] for t in texts]
                columns = part.columns
                if labelled:
                    columns[names.index("lang")] = pc.coalesce(part.column(names.index("lang")), pa.array(found, pa.string()))
                stay = [x != UNKNOWN and (languages is None or x in languages) for x in found]
                yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(stay, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
