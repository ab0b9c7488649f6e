"""Order-dependent operators that stay distributed when one key holds much of the data.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one
task; in the post feed one story id carries about a tenth of all messages, so
that task would hold a tenth of the topic. The operators here split each key's
rows into fixed-width chunks of the ordering column, do the order-dependent work
inside ``(key, chunk)``, and stitch chunk boundaries together through a small
per-chunk summary table. The summary has one row per (key, chunk), so its size
is bounded by the ordering range divided by the chunk width, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.session import ensure_checkpoint_dir

_CHUNK = "_chunk"


def _chunk_of(order_col: str, chunk_width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(chunk_width)).cast("bigint")


def previous_in_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    chunk_width: int,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<col>`` for each value column: the values of the row with the next smaller
    ``order_col`` in the same key, or NULL for a key's first row.

    ``order_col`` must be unique within a key. Work per task is bounded by
    ``chunk_width`` rows of one key, however skewed the keys are.
    """
    keys = list(keys)
    packed = F.struct(*[F.col(c) for c in value_cols])
    chunked = df.withColumn(_CHUNK, _chunk_of(order_col, chunk_width))

    in_chunk = Window.partitionBy(*keys, _CHUNK).orderBy(order_col)
    with_lag = chunked.withColumn("_prev_in_chunk", F.lag(packed).over(in_chunk))

    # Last row of every (key, chunk), then the last row of the key's previous non-empty chunk.
    chunk_last = chunked.groupBy(*keys, _CHUNK).agg(
        F.max_by(packed, F.col(order_col)).alias("_last")
    )
    by_chunk = Window.partitionBy(*keys).orderBy(_CHUNK)
    carried = chunk_last.select(
        *keys, _CHUNK, F.lag("_last").over(by_chunk).alias("_prev_chunk_last")
    )

    joined = with_lag.join(carried, on=[*keys, _CHUNK], how="left")
    prev = F.coalesce(F.col("_prev_in_chunk"), F.col("_prev_chunk_last"))
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[prev.getField(c).alias(f"{prefix}{c}") for c in value_cols],
    )
    return out


def running_sums(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    chunk_width: int,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<col>``: the sum of ``col`` over all rows with ``order_col`` up to this row's.

    ``order_col`` must be unique. Rows are cut into chunks of the ordering column;
    each chunk is summed on its own and offset by the totals of all earlier chunks,
    so no task ever holds the whole input.
    """
    chunked = df.withColumn(_CHUNK, _chunk_of(order_col, chunk_width))
    upto_row = (
        Window.partitionBy(_CHUNK)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = chunked.select(
        "*", *[F.sum(c).over(upto_row).alias(f"_local_{c}") for c in sum_cols]
    )

    # One row per chunk: a small table whose prefix sums give each chunk's offset.
    totals = chunked.groupBy(_CHUNK).agg(*[F.sum(c).alias(f"_total_{c}") for c in sum_cols])
    before = Window.orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _CHUNK,
        *[
            F.coalesce(F.sum(f"_total_{c}").over(before), F.lit(0)).alias(f"_offset_{c}")
            for c in sum_cols
        ],
    )
    joined = local.join(offsets, on=_CHUNK, how="inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_local_{c}") + F.col(f"_offset_{c}")).alias(f"{prefix}{c}") for c in sum_cols],
    )


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Number all rows 1, 2, ... in the given total order, without a single-task window.

    Rows are range-partitioned and sorted by the order, and written once to the
    checkpoint folder, so numbering and counting see the same partitions whatever
    the optimiser does. Each row's place in its partition is shifted by the rows of the
    partitions before; that table of counts has one row per partition.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # The id holds the partition number above 33 bits for the place inside it.
    written = ranged.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    parted = written.withColumn("_part", F.shiftright("_id", 33))
    counts = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    out = parted.join(F.broadcast(offsets), on="_part", how="inner")
    place = F.col("_id") - F.shiftleft("_part", 33) + 1
    return out.select((place + F.col("_offset")).alias(name), *[F.col(c) for c in df.columns])


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in the given order, numbered from 1.

    Plans as TakeOrderedAndProject: each partition keeps its own best ``k`` and
    only those cross the network.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(name, *[c for c in df.columns])
