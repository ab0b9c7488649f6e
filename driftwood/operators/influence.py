"""Ranking authors by who replies to them, a reply from an influential author counting more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.session import ensure_checkpoint_dir

DAMPING = 0.85
TOLERANCE = 5e-5
# Steps between two looks at how much has changed; each look is written to the checkpoint folder.
STEPS = 4


def replies_between(items: DataFrame) -> DataFrame:
    """(``a``, ``b``, ``replies``) for each author ``a`` who commented on items of another author ``b``."""
    parents = items.where("author is not null").select(F.col("id").alias("parent"), F.col("author").alias("b"))
    comments = items.where("type = 'comment' and author is not null and parent is not null").select("parent", F.col("author").alias("a"))
    return comments.join(parents, "parent").where("a != b").groupBy("a", "b").agg(F.count("*").alias("replies"))


def author_influence(items: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``author``, the ``replies`` received and the ``influence``; all influences add up to 1.

    An author passes ``damping`` of the own influence on to those replied to, by number of
    replies; what is left, and all of it from authors who reply to nobody, goes to all
    authors alike. What all get alike only sets the scale, so one unit each is put in
    instead, and the sums are scaled at the end. The sums are refined until no author's
    changes by more than ``tolerance`` of itself in a few steps; about as much is then
    still missing.
    """
    ensure_checkpoint_dir(items.sparkSession)
    items = items.select("id", "type", "parent", "author").checkpoint()  # read three times
    links = replies_between(items).checkpoint()
    given = links.groupBy("a").agg(F.sum("replies").alias("all_replies"))
    shares = links.join(given, "a").select("a", "b", (damping * F.col("replies") / F.col("all_replies")).alias("share")).checkpoint()
    authors = items.where("author is not null").select("author").distinct().checkpoint()

    def refined(now: DataFrame) -> DataFrame:
        passed = shares.join(now, F.col("a") == F.col("author")).groupBy("b").agg(F.sum(F.col("share") * F.col("value")).alias("got"))
        return authors.join(passed, F.col("author") == F.col("b"), "left").select("author", (1 + F.coalesce("got", F.lit(0.0))).alias("value"))

    now, change = authors.withColumn("value", F.lit(1.0)), 1.0
    while change > tolerance:
        new = now
        for _ in range(STEPS):
            new = refined(new)
        new = new.checkpoint()
        both = new.join(now.withColumnRenamed("value", "old"), "author")
        change = both.agg(F.max(F.abs(F.col("value") - F.col("old")) / F.col("value"))).first()[0] or 0.0
        now = new
    total = now.agg(F.sum("value")).first()[0]
    received = links.groupBy(F.col("b").alias("author")).agg(F.sum("replies").alias("replies"))
    return now.join(received, "author", "left").select(
        "author", F.coalesce("replies", F.lit(0)).alias("replies"), (F.col("value") / F.lit(total)).alias("influence"))
