"""Quality rules for web text: fixed repetition and length rules, and a learned likeness to good text.

The learned part compares two multinomials over hashed word n-grams, one of trusted
documents and one of the whole corpus. A document's score is the mean log-likelihood
ratio of its n-grams, so long and short texts are on one scale, and every document is
kept or dropped by the same threshold. All of it runs in Spark SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.ngrams import hashed_words, joined_pairs
from driftwood.operators.barrier import evaluate_once
from driftwood.sources.tables import read_table

BLANKS = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

BUCKETS = 10_000
TRUSTED_DOCUMENTS = 5_000
LEAST_SCORE = -0.06


def with_hashes(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by its ``words``, parted by ASCII white space, and hashes of them and of neighbouring ``pairs``.

    A null text has none.
    """
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), BLANKS), "")
    return docs.withColumn("words", words).withColumn("hashes", hashed_words(F.col("words"))) \
        .withColumn("pairs", joined_pairs("hashes", 1)).drop("text")


def repeated_words(words: DataFrame) -> DataFrame:
    """Replace word ``pairs`` by ``n_repeat_words``: words inside a run of ``WINDOW`` words that occurs again.

    Runs are compared by a 64-bit hash. Only texts with an equal pair of runs are looked at
    further: their runs are sorted by hash, which puts equal ones side by side, and the
    positions found are then walked in order to count each word once.
    """
    others, window = [c for c in words.columns if c != "pairs"], WINDOW
    hashed = words.withColumn("__fours", joined_pairs("pairs", 2)).select(*others, joined_pairs("__fours", 4).alias("__runs"))
    repeats = F.size(F.array_distinct("__runs")) < F.size("__runs")
    placed = F.array_sort(F.transform("__runs", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    ordered = evaluate_once(hashed.select(*others, F.when(repeats, placed).alias("__placed")))
    size = F.size("__placed")
    before = F.concat(F.array(F.lit(None)), F.slice("__placed", 1, F.greatest(size - 1, F.lit(0))))
    after = F.slice("__placed", 2, F.greatest(size, F.lit(0)))
    same = F.zip_with(F.zip_with("__placed", before, lambda x, y: F.struct(x["at"].alias("at"), x["hash"].alias("hash"),
                                                                           (x["hash"] == y["hash"]).alias("again"))),
                      after, lambda x, y: F.when(x["again"] | (x["hash"] == y["hash"]), x["at"]))
    positions = F.array_sort(F.filter(same, lambda x: x.isNotNull()))
    state = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    counted = F.aggregate(positions, state, lambda s, at: F.struct(
        (s["words"] + at + window - F.greatest(at, s["end"])).alias("words"), (at + window).alias("end")), lambda s: s["words"])
    return ordered.select(*others, F.coalesce(counted, F.lit(0)).cast("long").alias("n_repeat_words"))


def text_figures(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``doc_id``, its ``score`` and what the fixed rules count in its text; all zero for a null text.

    Each text is split into words once, for the score and the rules together.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    symbols = (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")
    split = with_hashes(docs.select("doc_id", "text", lines.alias("lines"), symbols.alias("n_symbols")))
    return repeated_words(split.select(
        "doc_id", mean_ratio(ratios).alias("score"), F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "pairs"))


def bucket(ngram: Column) -> Column:
    """The bucket that a hashed word or word pair is counted in."""
    return F.pmod(ngram, F.lit(BUCKETS)).cast("int")


def likelihood_ratios(corpus: DataFrame, trusted: DataFrame) -> list[float]:
    """For each n-gram bucket the log of its share in ``trusted`` over that in ``corpus``.

    Every bucket counts once more than it occurs. Without any trusted text all are zero.
    """
    def counts(docs: DataFrame, name: str) -> DataFrame:
        ngrams = with_hashes(docs.select("text")).select(F.explode(F.concat("hashes", "pairs")).alias("ngram"))
        return ngrams.groupBy(bucket(F.col("ngram")).alias("bucket")).agg(F.count("*").alias(name))

    both = corpus.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")) \
        .join(counts(corpus, "all"), "bucket", "left").join(counts(trusted, "good"), "bucket", "left").fillna(0)
    rows = sorted(both.collect())  # BUCKETS rows, whatever the corpus holds
    n_all, n_good = sum(r["all"] for r in rows), sum(r["good"] for r in rows)
    if not n_good:
        return [0.0] * BUCKETS
    return [math.log((r["good"] + 1) / (n_good + BUCKETS)) - math.log((r["all"] + 1) / (n_all + BUCKETS)) for r in rows]


def mean_ratio(ratios: list[float]) -> Column:
    """The mean log-likelihood ratio of the words and word pairs in ``hashes`` and ``pairs``; 0 if there are none."""
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")  # folded into one constant
    total = F.aggregate(F.concat("hashes", "pairs"), F.lit(0.0), lambda s, h: s + F.get(table, bucket(h)))
    return F.when(F.size("hashes") > 0, total / (2 * F.size("hashes") - 1)).otherwise(0.0)


def judge(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``doc_id``, the rules' figures, ``base_failed``, ``score`` and ``kept`` of every document.

    A document fails the fixed rules with under 20 words, or over 30 % of them in runs
    of 8 that repeat. Of the others those with at least ``least_score`` are kept. Repeated
    rows are each judged.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    figures = text_figures(docs, likelihood_ratios(docs, trusted)).withColumn("base_failed", failed)
    return figures.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule figures and verdict of every document, with documents labelled good as the trusted text.

    The trusted text is at most ``TRUSTED_DOCUMENTS`` labelled documents, chosen by a hash
    of their ids, so their ids can be sent to every task; the corpus counts are of all.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0 and doc_id is not null") \
        .select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(TRUSTED_DOCUMENTS)
    judged = judge(docs, docs.join(F.broadcast(good), "doc_id"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
