"""Hashes of words and of word sequences, in Spark SQL expressions.

A sequence's hash is made from the hashes of its two halves, so each word is hashed once
however many sequences it stands in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashed_words(words: Column) -> Column:
    """The 64-bit hash of each word."""
    return F.transform(words, lambda w: F.xxhash64(w))


def joined_pairs(hashes: str, apart: int) -> Column:
    """Hashes of the sequences made of every entry of a column and the one ``apart`` places on."""
    n = F.greatest(F.size(hashes) - apart, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, apart + 1, n), lambda a, b: F.xxhash64(a, b))
