"""Connected components of a graph whose edges are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.session import ensure_checkpoint_dir


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them or the node itself.

    ``edges`` has each edge once, from ``a`` down to ``b``. With ``larger_only`` a node
    looks at all neighbours and moves the larger ones, else it moves the smaller ones
    and itself. Alternating the two turns every component into a star.
    """
    seen = edges.union(edges.select("b", "a")) if larger_only else edges
    least = seen.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = seen.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``edges`` (``a``, ``b``); the root is the smallest node.

    Self-links and rows with a null add nothing. Each round is written to the shared
    checkpoint folder; rounds grow with the logarithm of a component's size.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .where("a != b").distinct().checkpoint()
    before = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .union(now.select("b", "b")).distinct()
        before = state
        now = _to_smallest(_to_smallest(now, True), False).checkpoint()
