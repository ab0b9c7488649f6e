"""Dealing documents out to shards of nearly equal size, with equal texts kept together.

The method is Karmarkar-Karp differencing. It starts with one partial partition for
each group of equal texts: the group in one shard and the others empty. Again and
again it takes the two partial partitions with the largest spread between their fullest
and emptiest shard, and joins them the opposite way round, so that the differences
cancel. Spark does this for many buckets of groups at once, and then once more for what
the buckets have left, which is one row of shard sizes for each.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.numbering import number_within
from driftwood.session import ensure_checkpoint_dir
from driftwood.sources.tables import read_table

SHARDS = 40
GROUPS_PER_BUCKET = 10_000
MOST_BUCKETS = 10_000  # bounds what the driver gets: one row of shard sizes for each


def difference(sizes: np.ndarray) -> np.ndarray:
    """Where each shard of each partial partition goes so that the joined sizes are near equal.

    ``sizes`` has a row for each partial partition and a column for each of its shards;
    so has the result, with the joined shard's number.
    """
    n, shards = sizes.shape
    if not n:
        return np.zeros((0, shards), np.int64)
    order = np.argsort(-sizes, axis=1, kind="stable")
    parts = dict(enumerate(np.take_along_axis(sizes, order, 1)))
    heap = [(int(p[-1] - p[0]), k) for k, p in parts.items()]
    heapq.heapify(heap)
    joined = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = parts.pop(a) + parts.pop(b)[::-1]
        rank = np.argsort(-total, kind="stable")
        joined.append((a, b, rank))
        new = n + len(joined) - 1
        parts[new] = total[rank]
        heapq.heappush(heap, (int(total[rank[-1]] - total[rank[0]]), new))
    labels = {heap[0][1]: np.arange(shards)}
    for k in range(len(joined) - 1, -1, -1):
        a, b, rank = joined[k]
        label = np.empty(shards, np.int64)
        label[rank] = labels.pop(n + k)
        labels[a], labels[b] = label, label[::-1]
    result = np.empty((n, shards), np.int64)
    np.put_along_axis(result, order, np.stack([labels[k] for k in range(n)]), 1)
    return result


def balanced_groups(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard``, from 0, to rows of (``group``, ``size``) so that the shards' sizes are near equal.

    Each group is one row and stays whole. ``groups`` is read twice: pass a table that
    is written down.
    """
    buckets = min(MOST_BUCKETS, -(-groups.count() // GROUPS_PER_BUCKET)) or 1

    def spread(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values("group", ignore_index=True)
        sizes = np.zeros((len(bucket), shards), np.int64)
        sizes[:, 0] = bucket["size"]
        return bucket.assign(part=difference(sizes)[:, 0])

    kind = groups.schema["group"].dataType.simpleString()
    parts = groups.select("group", "size", F.pmod(F.xxhash64("group"), F.lit(buckets)).alias("bucket")) \
        .groupBy("bucket").applyInPandas(spread, f"group {kind}, size long, bucket long, part long").checkpoint()
    sizes = np.zeros((buckets, shards), np.int64)
    for r in parts.groupBy("bucket", "part").agg(F.sum("size").alias("size")).collect():
        sizes[r.bucket, r.part] = r["size"]
    final = [(b, p, int(s)) for b, row in enumerate(difference(sizes)) for p, s in enumerate(row)]
    moves = groups.sparkSession.createDataFrame(final, "bucket long, part long, shard int")
    return parts.join(moves, ["bucket", "part"]).select("group", "size", "shard")


def balanced_shards(docs: DataFrame, shards: int = SHARDS, overhead: int = 16) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    A document's size is the bytes of its text and ``overhead``; a null text counts as
    empty. Slots number a shard's documents from 0 without gaps. Repeated rows have a
    slot each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.sha2(text, 256).alias("group")).checkpoint()
    groups = rows.groupBy("group").agg(F.sum("size").alias("size")).checkpoint()
    dealt = rows.join(balanced_groups(groups, shards).select("group", "shard"), "group").drop("group")
    return number_within(dealt.checkpoint(), "shard", "slot")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    dealt = balanced_shards(read_table(spark, data_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
