"""Numbering the rows of large groups without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PART = 200_000


def number_within(df: DataFrame, group: str, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, with no gap.

    Each group is cut into parts by a hash of its rows. The parts are numbered on
    their own, and each starts after the rows of the parts before it, so a group that
    holds a third of all rows is spread over many tasks. Equal rows get numbers of
    their own. ``df`` is read three times: pass one that is written down.
    """
    parts = max(1, -(-df.count() // ROWS_PER_PART)) * 8
    cut = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    sizes = cut.groupBy(group, "__part").agg(F.count("*").alias("__rows"))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(group).alias("__group"), F.col("__part").alias("__of"),
                          F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy(group, "__part").orderBy(*df.columns)
    numbered = cut.withColumn("__place", F.row_number().over(within) - 1)
    same = F.col(group).eqNullSafe(F.col("__group")) & (F.col("__part") == F.col("__of"))
    return numbered.join(starts, same).select(*df.columns, (F.col("__start") + F.col("__place")).alias(name))
