"""Evaluate expensive derived columns once per row.

Catalyst pushes a filter below the projection that defines the filtered column
by substituting the column's expression into the predicate. For a cheap column
that is a win; for a column derived from parsing a JSON document it means the
document is parsed again for every reference in the predicate and once more in
the projection. Passing the rows through a generator (``inline`` of a one-row
array) is a boundary filters on its output cannot cross, so the parse happens
once and later filters read the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, with every column computed before any later filter."""
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.inline(F.array(row)))
