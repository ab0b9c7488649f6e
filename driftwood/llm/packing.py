"""Packing tokenised documents into training sequences of a fixed length.

The method is minimum bin slack. A sequence takes the longest piece left and then the
combination of other lengths that fills it best, which a subset-sum over bitsets finds;
those pieces are removed and the next sequence is filled. Pieces of one length are
alike, so all of this works on how many pieces have each length, at most one number
per token of a sequence, whatever the size of the corpus. Spark cuts the documents,
counts the lengths, and deals the pieces out to the places that the filling has made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.numbering import number_within
from driftwood.llm.token_counts import slices
from driftwood.llm.tokens import tokenizer_path, worker_tokenizer
from driftwood.session import ensure_checkpoint_dir
from driftwood.sources.tables import read_table

CAPACITY = 4096
END_ID = 1


def token_pieces(
    docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID, tokenizer_dir: str | None = None
) -> DataFrame:
    """Token ids of every document and an end id, cut where they exceed ``capacity``.

    One row per piece: ``doc_id``, ``piece`` from 0, ``start`` (ids of the document
    before it), ``length`` and ``ids``, little-endian unsigned 32-bit integers. A null
    or empty text has the end id alone. Repeated rows are cut each on their own.
    """
    kind = docs.schema["doc_id"].dataType
    names = ["doc_id", "piece", "start", "length", "ids"]
    end, size = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = worker_tokenizer(tokenizer_path(tokenizer_dir))
        for batch in batches:
            for part in slices(batch):
                rows, starts, pieces = [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    ids = ids_of.encode(text or "") + end
                    for start in range(0, len(ids), size):
                        rows.append(row)
                        starts.append(start // 4)
                        pieces.append(ids[start : start + size])
                start = np.array(starts, np.int64)
                length = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array((start // capacity).astype(np.int32)),
                     pa.array(start), pa.array(length), pa.array(pieces, pa.binary())], names=names)

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind.simpleString()}, piece int, start long, length long, ids binary")


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The uses of each length whose sum is the largest that ``room`` can hold.

    Bit s of ``sums`` is set when some choice of the lengths seen so far adds up to s.
    """
    sums, steps, inside = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            more = (sums | sums << length) & inside
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
        if sums >> room:
            break
    left, uses = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> left & 1:
            uses[length] = uses.get(length, 0) + 1
            left -= length
    return uses


def fill_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(how many sequences, uses of each length in one of them), until no piece is left.

    A filling is repeated while pieces of all its lengths remain, so the list stays
    short: it grows with the number of different lengths, not with their counts.
    """
    left, found = {k: v for k, v in counts.items() if v}, []
    while left:
        longest = max(left)
        others = left | {longest: left[longest] - 1}
        uses = fullest(others, capacity - longest)
        uses[longest] = uses.get(longest, 0) + 1
        times = min(left[k] // n for k, n in uses.items())
        found.append((times, uses))
        for k, n in uses.items():
            left[k] -= times * n
            if not left[k]:
                del left[k]
    return found


def places(fillings: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """For each length, rows (first piece number, first sequence, uses per sequence, first offset)."""
    first, rows, sequence = {}, {}, 0
    for times, uses in fillings:
        offset = 0
        for length, n in uses.items():
            rows.setdefault(length, []).append((first.get(length, 0), sequence, n, offset))
            first[length] = first.get(length, 0) + times * n
            offset += length * n
        sequence += times
    return {k: np.array(v, np.int64) for k, v in rows.items()}


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Each sequence is filled from offset 0 without gaps, and no piece is cut. Only the
    count of each length comes to the driver. ``pieces`` is read more than once: pass
    one that is written down.
    """
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    table, columns = places(fill_sequences(counts, capacity)), pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = (batch.column(c).to_numpy() for c in ("length", "__number"))
            sequence, offset = np.zeros((2, len(lengths)), np.int64)
            for length in np.unique(lengths):
                here = lengths == length
                rows = table[length]
                row = rows[np.searchsorted(rows[:, 0], numbers[here], "right") - 1]
                turn, copy = np.divmod(numbers[here] - row[:, 0], row[:, 2])
                sequence[here], offset[here] = row[:, 1] + turn, row[:, 3] + copy * length
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence), pa.array(offset)], names=[*columns, "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return number_within(pieces, "length", "__number").mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document stands, with a checksum of its ids in place of them.

    The pieces are written once to the shared checkpoint folder, so no text is encoded twice.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces.checkpoint(), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in as few sequences of at most 4,096 tokens as minimum bin slack finds."""
    return pack_documents(read_table(spark, data_dir, "documents"))
