"""Grouped counts, frequency lists, top-k and repeated-value reports over any table.

Counts group NULL as its own value. Orders are total and repeatable: count
descending, then the key ascending by code point (Spark compares strings by
UTF-8 bytes, which is code-point order) with NULL last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.operators.sequence import top_k, with_positions

COUNT = "Count"


def count_by(df: DataFrame, keys: Sequence[str] | str, name: str = COUNT) -> DataFrame:
    """Rows per distinct key (NULL a group); partial counts are combined before the shuffle."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _frequency_order(key: str, name: str = COUNT):
    return [F.col(name).desc(), F.col(key).asc_nulls_last()]


def _in_order(groups: DataFrame, key: str, name: str) -> DataFrame:
    numbered = with_positions(groups, _frequency_order(key, name))
    return numbered.withColumn("position", F.col("position").cast("int"))


def frequency_list(df: DataFrame, key: str, name: str = COUNT) -> DataFrame:
    """Every group, most frequent first, numbered by ``position`` from 1."""
    return _in_order(count_by(df, key, name), key, name)


def top_values(df: DataFrame, key: str, k: int, name: str = COUNT) -> DataFrame:
    """The ``k`` most frequent groups, numbered by ``rank`` from 1."""
    return top_k(count_by(df, key, name), _frequency_order(key, name), k)


def repeated_values(df: DataFrame, key: str, name: str = COUNT) -> DataFrame:
    """Groups occurring more than once (unordered)."""
    return count_by(df, key, name).where(F.col(name) > 1)


def repeated_values_ranked(df: DataFrame, key: str, name: str = COUNT) -> DataFrame:
    """Groups occurring more than once, most frequent first, numbered by ``position``."""
    return _in_order(repeated_values(df, key, name), key, name)
