"""Removing passages that already occur earlier in the corpus, byte for byte.

A passage counts from 100 bytes. Every window of 100 bytes is filed under the smallest
hash among the short strings inside it, so equal windows always meet, and neighbouring
windows mostly share that hash and travel together as one segment. A segment travels as a
128-bit digest: one that equals an earlier one is a repeat as a whole. Only where one hash
has several different segments are their bytes fetched. Those are put in suffix-array order, by doubling the compared length and
sorting again only where suffixes still tie, and windows that tie over the full length
are repeats of the first of them. A passage that very many documents share has as many
different segments at its ends, all under one hash; their windows are compared by hashes
of the full length instead, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest as digest

from driftwood.llm.token_counts import slices
from driftwood.session import remove_own_folder, run_folder
from driftwood.sources.tables import read_table

LENGTH = 100
GRAM = 20
SEGMENTS_PER_SHARD = 10_000
CROWD = 2_000
_BASE = 0x9E3779B97F4A7C15


def smallest_hashes(codes: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``length`` bytes the smallest hash of its ``GRAM`` byte strings, and where it first is."""
    hashes, width = codes.astype(np.uint64) + np.uint64(1), 1
    single = hashes
    while width < GRAM:  # Horner's rule, by joining runs of known hashes
        step, tail = (width, hashes) if 2 * width <= GRAM else (1, single)
        hashes = hashes[: len(hashes) - step] * np.uint64(pow(_BASE, step, 1 << 64)) + tail[width : width + len(hashes) - step]
        width += step
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    span, wanted, at = 1, length - GRAM + 1, np.arange(len(hashes))
    while span < wanted:
        step = min(span, wanted - span)
        later = hashes[step:] < hashes[: len(hashes) - step]
        at = np.where(later, at[step:], at[: len(at) - step])
        hashes = np.minimum(hashes[: len(hashes) - step], hashes[step:])
        span += step
    return hashes, at


def equal_prefixes(codes: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The place in suffix order of each position's class, one class for equal ``length`` bytes."""
    done, n = min(7, length), len(codes)
    padded = np.concatenate([codes.astype(np.int64) + 1, np.zeros(done, np.int64)])
    packed = np.zeros(n, np.int64)
    for k in range(done):  # 9 bits for each of the first bytes; beyond the end: 0, before all others
        packed = packed << 9 | padded[k : k + n]
    order = np.argsort(packed)
    heads = np.concatenate([[True], np.diff(packed[order]) != 0])[:n]
    starts = np.flatnonzero(heads)
    sizes = np.diff(np.append(starts, n))
    rank = np.zeros(n + length, np.int64)
    rank[order] = np.repeat(starts, sizes) + 1
    open_ = order[np.repeat(sizes > 1, sizes)]
    while done < length and len(open_):
        step = min(done, length - done)
        old, then = rank[open_], rank[open_ + step]
        by = np.lexsort((then, old))
        open_, old, then = open_[by], old[by], then[by]
        group = np.concatenate([[True], old[1:] != old[:-1]])
        part = group | np.concatenate([[True], then[1:] != then[:-1]])
        starts, groups = np.flatnonzero(part), np.flatnonzero(group)
        first = starts[np.cumsum(part) - 1]
        rank[open_] = old + first - groups[np.cumsum(group) - 1]
        sizes = np.diff(np.append(starts, len(open_)))
        open_, done = open_[np.repeat(sizes > 1, sizes)], done + step
    return rank[: len(codes)]


def window_hashes(codes: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """A hash of each window of ``length`` bytes, made from those of two shorter ones that cover it."""
    hashes, width = codes.astype(np.uint64) + np.uint64(1), 1
    while width < length:
        step = min(width, length - width)
        hashes = hashes[:-step] * np.uint64(_BASE) + hashes[step:]
        hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(32)
        width += step
    return hashes


def whole_windows(sizes: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place in all bytes, segment, place in the segment) of the windows inside segments that stand in a row."""
    segment = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(len(segment)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.flatnonzero(inside + length <= sizes[segment])
    return at, segment[at], inside[at]


def joined_runs(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end) of the maximal runs that overlapping or touching spans of a row make."""
    order = np.lexsort((starts, rows))
    rows, starts, ends = rows[order], starts[order], ends[order]
    shift = rows * (int(ends.max(initial=0)) + 2)  # keeps the spans of different rows apart
    reach = np.maximum.accumulate(ends + shift)
    new = np.concatenate([[True], starts[1:] + shift[1:] > reach[:-1]])[: len(rows)]
    last = np.append(np.flatnonzero(new)[1:], len(rows)) - 1 if len(rows) else np.zeros(0, np.int64)
    return rows[new], starts[new], (reach - shift)[last]


def repeated_passages(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``cuts`` (start, end in bytes) of documents with repeats.

    A byte is cut if it lies in a string of ``length`` bytes that also starts earlier: in a
    document with a smaller id, or further up in the same one. Rows that share an id but not
    a text count as documents in the order of a hash of the text; equal rows count once.
    Null ids come first. Null and short texts have no repeats. Hashes with more than
    ``crowd`` different segments have their windows compared by hash.
    """
    folder = run_folder(docs.sparkSession, "passages")
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    key = f"doc_id {kind}, text_hash long"

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows, found, digests = [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    body = (text or "").encode()
                    if len(body) >= length:
                        smallest, at = smallest_hashes(np.frombuffer(body, np.uint8), length)
                        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
                        last = np.append(first[1:], len(smallest)) - 1
                        found.append((smallest[first].view(np.int64), first, last))
                        rows.append(np.full(len(first), row))
                        digests += [digest(body[a:b]) for a, b in zip(first.tolist(), (last + length).tolist())]
                columns = [np.concatenate(x).astype(np.int64) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
                columns += [*np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T]
                at = pa.array(np.concatenate(rows) if rows else np.zeros(0, np.int64))
                yield pa.RecordBatch.from_arrays([part.column(0).take(at), part.column(1).take(at), *map(pa.array, columns)],
                                                 names=["doc_id", "text_hash", "anchor", "first", "last", "a", "b"])

    def written(df: DataFrame, name: str) -> DataFrame:  # compressed, which a checkpoint is not
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return df.sparkSession.read.parquet(f"{folder}/{name}")

    def same(a: DataFrame, b: DataFrame) -> Column:
        return a.doc_id.eqNullSafe(b.doc_id) & (a.text_hash == b.text_hash)

    # All segments of a hash meet once, sorted by digest and place; the rest reads what that finds.
    place = F.struct("doc_id", "text_hash", "first")
    alike, hashed = Window.partitionBy("anchor", "a", "b").orderBy("doc_id", "text_hash", "first"), Window.partitionBy("anchor")
    filed = keyed.mapInArrow(file, f"{key}, anchor long, first long, last long, a long, b long").repartition("anchor")
    met = filed.withColumn("again", place != F.first(place).over(alike)) \
        .withColumn("several", (F.min("a").over(hashed) != F.max("a").over(hashed)) | (F.min("b").over(hashed) != F.max("b").over(hashed)))
    met = written(met.where("again or several").select("doc_id", "text_hash", "anchor", "first", "last", "again"), "met")
    again = met.where("again").select("doc_id", "text_hash", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    runs = met.where("not again").groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("anchor", "first", "last")).alias("runs"))
    distinct = keyed.join(runs, same(keyed, runs)).select(keyed.doc_id, keyed.text_hash, "text", "runs")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 100):
                rows, out = [], []
                for row, (text, found) in enumerate(zip(part.column("text").to_pylist(), part.column("runs").to_pylist())):
                    codes = text.encode()
                    out += [(r["anchor"], r["first"], codes[r["first"] : r["last"] + length]) for r in found]
                    rows += [row] * len(found)
                anchor, start, body = zip(*out) if out else ((), (), ())
                at = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(at), part.column(1).take(at), pa.array(anchor, pa.int64()), pa.array(start, pa.int64()),
                     pa.array(body, pa.binary())], names=["doc_id", "text_hash", "anchor", "start", "body"])

    firsts = written(distinct.mapInArrow(cut_out, f"{key}, anchor long, start long, body binary"), "firsts")
    place = F.struct("doc_id", "text_hash", "start")

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        place = ["doc_id", "text_hash", "start"]
        shard = shard.drop_duplicates(place).sort_values(place, na_position="first", ignore_index=True)
        sizes = shard["body"].map(len).to_numpy()
        doc = shard.groupby(["doc_id", "text_hash"], dropna=False, sort=False).ngroup().to_numpy()
        rank = equal_prefixes(np.frombuffer(b"".join(shard["body"]), np.uint8), length)
        at, segment, inside = whole_windows(sizes, length)
        rank, start = rank[at], shard["start"].to_numpy()[segment] + inside
        order = np.lexsort((start, doc[segment], rank))
        repeat = order[1:][rank[order[1:]] == rank[order[:-1]]]
        row, a, b = joined_runs(doc[segment[repeat]], start[repeat], start[repeat] + length)
        one = shard.drop_duplicates(["doc_id", "text_hash"])[["doc_id", "text_hash"]].iloc[row]
        return one.assign(start=a, end=b)

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                bodies = part.column("body").to_pylist()
                at, segment, inside = whole_windows(np.fromiter(map(len, bodies), np.int64, len(bodies)), length)
                hashes = window_hashes(np.frombuffer(b"".join(bodies), np.uint8), length)[at].view(np.int64)
                rows = pa.array(segment)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(rows) for c in ("doc_id", "text_hash", "anchor")),
                     pa.array(part.column("start").to_numpy()[segment] + inside), pa.array(hashes)],
                    names=["doc_id", "text_hash", "anchor", "start", "window"])

    bodies = written(firsts.groupBy("anchor").agg(F.count("*").alias("n")), "bodies")
    few, many = bodies.where(F.col("n") <= crowd), bodies.where(F.col("n") > crowd)
    shards = -(-(few.agg(F.sum("n")).first()[0] or 0) // SEGMENTS_PER_SHARD) or 1
    partly = firsts.join(few, "anchor", "left_semi").groupBy(F.pmod("anchor", F.lit(shards)).alias("shard")).applyInPandas(
        lambda _, shard: compare(shard), f"{key}, start long, end long")
    windows = firsts.join(many, "anchor", "left_semi").select("doc_id", "text_hash", "anchor", "start", "body") \
        .mapInArrow(hash_windows, f"{key}, anchor long, start long, window long")
    twice = windows.groupBy("anchor", "window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    crowded = windows.join(twice, ["anchor", "window"]).where(place > F.col("first")) \
        .select("doc_id", "text_hash", "start", (F.col("start") + length).alias("end"))
    cuts = again.union(partly).union(crowded).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("cuts"))
    found = written(cuts, "cuts")
    for name in ("met", "firsts", "bodies"):  # most of the disk space, and read for the last time
        remove_own_folder(docs.sparkSession, f"{folder}/{name}")
    return found


def without_repeats(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed ``runs`` (start, end) and the bytes ``kept`` of every document."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    cuts = repeated_passages(docs, length, crowd)
    found = keyed.join(cuts, keyed.doc_id.eqNullSafe(cuts.doc_id) & (keyed.text_hash == cuts.text_hash), "left") \
        .select(keyed.doc_id, "text", "cuts")
    run = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sizes, runs, kept = [], [], []
                for text, spans in zip(part.column("text").to_pylist(), part.column("cuts").to_pylist()):
                    codes = (text or "").encode()
                    edges = np.array([(s["start"], s["end"]) for s in spans or ()], np.int64).reshape(-1, 2)
                    _, a, b = joined_runs(np.zeros(len(edges), np.int64), edges[:, 0], edges[:, 1])
                    sizes.append(len(codes))
                    runs.append([{"start": s, "end": e} for s, e in zip(a.tolist(), b.tolist())])
                    kept.append(b"".join(codes[s:e] for s, e in zip([0, *b.tolist()], [*a.tolist(), len(codes)])))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(run)), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "runs", "kept"])

    return found.mapInArrow(remove, f"doc_id {kind}, n_bytes long, runs array<struct<start: long, end: long>>, kept binary")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, removed bytes and runs, and a checksum of what is left of every document."""
    left = without_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("runs").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
