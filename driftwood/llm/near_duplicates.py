"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, and texts that share most of their word sequences differ in
few of them. Pairs that differ in at most a few bits are found by joining the binary
trie of all fingerprints with itself: two nodes are visited together, every branch
where they part costs one bit, and a pair of nodes is given up as soon as it has cost
more than allowed. Of the two halves of a fingerprint one has at most half of the
differing bits, so the trie is joined once with either half on top and a small
allowance there, which cuts most pairs of nodes off early.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.components import connected_components
from driftwood.llm.token_counts import slices
from driftwood.session import ensure_checkpoint_dir
from driftwood.sources.tables import read_table

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
NODE_FINGERPRINTS = 1 << 14
_BLOCK = 1 << 16
_FRONTIER = 1 << 20


def fingerprint(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """The bits that are set in over half of the hashes of a text's word shingles.

    Words are parted by ASCII white space and compared without ASCII case. A text with
    fewer words than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode(errors="replace").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - words_each + 1)
    starts, stops = [0, *(ends[: n - 1] + 1).tolist()], ends[-n:].tolist()
    counts = np.zeros(64, np.int64)
    for k in range(0, n, _BLOCK):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[k : k + _BLOCK], stops[k : k + _BLOCK])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint as a signed 64-bit integer, of every document."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                codes = np.array([fingerprint(x, words_each) for x in part.column("text").to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(codes.view(np.int64))], names=["doc_id", "code"])

    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, code long")


def merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest reachable position for each position, after adding links between a and b."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root != root[root]).any():
            root = root[root]
    return root


def join_tries(codes: np.ndarray, depth: int, top_bits: int, most_bits: int) -> np.ndarray:
    """Roots of the groups that links within ``most_bits`` make among sorted distinct codes.

    The codes are those below one node at ``depth``, or below two, whose cross pairs are
    then the ones looked for. Pairs may differ in ``top_bits`` of their upper half. Node
    pairs that links found so far have already joined are passed over.
    """
    root = np.arange(len(codes))
    for k in range(1, min(9, len(codes))):  # neighbours in order are often linked: a cheap start
        near = np.flatnonzero(np.bitwise_count(codes[k:] ^ codes[:-k]) <= most_bits)
        root = merge_roots(root, near, near + k)
    tops = codes >> np.uint64(64 - depth) if depth else np.zeros(len(codes), np.uint64)
    cut = int(np.searchsorted(tops, tops[0], "right"))
    cost = int(np.bitwise_count(tops[0] ^ tops[-1]))
    first = (0, cut, 0, cut, 0) if cut == len(codes) else (0, cut, cut, len(codes), cost)
    stack = [(depth, np.array([first]).T)]
    zeros: dict[int, np.ndarray] = {}
    while stack:
        level, pairs = stack.pop()
        if pairs.shape[1] > _FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(level, pairs[:, half:]), (level, pairs[:, :half])]
            continue
        if level not in zeros:
            bit = codes >> np.uint64(63 - level) & np.uint64(1)
            zeros[level] = np.concatenate([[0], np.cumsum(bit == 0)])
        z, (a, b, c, d, e) = zeros[level], pairs
        ab, cd = a + z[b] - z[a], c + z[d] - z[c]
        two = a != c
        pairs = np.hstack([(a, ab, c, cd, e), (ab, b, cd, d, e), (a, ab, cd, d, e + 1), np.array((ab, b, c, cd, e + 1))[:, two]])
        a, b, c, d, e = pairs
        allowed = top_bits if level < 32 else most_bits
        pairs = pairs[:, (a < b) & (c < d) & (e <= allowed) & ((a != c) | (b - a > 1))]
        a, b, c, d, e = pairs
        single = (b - a == 1) & (d - c == 1)
        x, y = a[single], c[single]
        linked = np.bitwise_count(codes[x] ^ codes[y]) <= most_bits
        root = merge_roots(root, x[linked], y[linked])
        changes = np.concatenate([[0], np.cumsum(root[1:] != root[:-1])])
        joined = (changes[a] == changes[b - 1]) & (changes[c] == changes[d - 1]) & (root[a] == root[c])
        pairs = pairs[:, ~single & ~joined]
        if pairs.shape[1]:
            stack.append((level + 1, pairs))
    return root


def near_links(codes: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``code`` values within ``most_bits`` of each other.

    A pair of trie nodes is one group, and a code goes to the groups of its own node. A
    group returns a link from each code to the smallest it is connected with there, so
    many codes close together never turn into all their pairs.
    """
    n = codes.count()
    depth = min(16, max(0, math.ceil(math.log2(max(n, 1) / NODE_FINGERPRINTS))))
    tops = (most_bits // 2, most_bits - most_bits // 2 - 1)

    def node_pairs(half: int) -> Column:
        turned = F.col("code") if half == 0 else F.shiftleft("code", 32).bitwiseOR(F.shiftrightunsigned("code", 32))
        top = F.shiftrightunsigned(turned, 64 - depth) if depth else F.lit(0).cast("long")
        others = [top.bitwiseXOR(F.lit(x).cast("long")) for x in range(1 << depth) if x.bit_count() <= tops[half]]
        return F.array(*(F.struct(F.lit(half).alias("half"), F.least(top, other).alias("low"),
                                  F.greatest(top, other).alias("high"), turned.alias("turned")) for other in others))

    halves = [h for h in (0, 1) if tops[h] >= 0]
    dealt = codes.select(F.inline(F.concat(*map(node_pairs, halves))))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        half, low, high = (int(group[c].iat[0]) for c in ("half", "low", "high"))
        x = np.unique(group["turned"].to_numpy().view(np.uint64))
        if len(x) < 2 or low != high and len(np.unique(x[[0, -1]] >> np.uint64(64 - depth))) < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        root = join_tries(x, depth, tops[half], most_bits)
        own = x << np.uint64(32) | x >> np.uint64(32) if half else x
        linked = np.flatnonzero(root != np.arange(len(x)))
        return pd.DataFrame({"a": own[linked].view(np.int64), "b": own[root[linked]].view(np.int64)})

    return dealt.groupBy("half", "low", "high").applyInPandas(join, "a long, b long")


def duplicate_groups(docs: DataFrame, words_each: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``code`` and ``component_id``, the smallest id reachable over near fingerprints.

    Documents with equal fingerprints, those without words among them, are linked.
    Repeated rows are each returned; null ids are never a group's smallest id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, words_each).checkpoint()
    codes = marked.groupBy("code").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(near_links(codes.select("code"), most_bits))
    grouped = codes.join(roots.withColumnRenamed("node", "code"), "code", "left") \
        .select("code", "first", F.coalesce("root", "code").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = grouped.join(smallest, "root").select("code", "component_id")
    return marked.join(labels, "code").select("doc_id", "code", "component_id")


def keep_one_of_each(docs: DataFrame, words_each: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The rows of ``docs``, with all their columns, less all but one of each near-duplicate group.

    The row with the smallest id stays, and of repeated ids the one with the smallest
    hash of its text.
    """
    text = F.xxhash64("text")
    keyed = docs.select(F.struct("doc_id", text.alias("text_hash")).alias("doc_id"), "text")
    groups = duplicate_groups(keyed, words_each, most_bits)
    stay = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows")) \
        .select(F.col("doc_id.doc_id").alias("__id"), F.col("doc_id.text_hash").alias("__hash"), F.col("rows").alias("__rows"))
    kept = docs.join(stay, docs.doc_id.eqNullSafe(F.col("__id")) & (text == F.col("__hash")))
    once = kept.where("__rows = 1").select(*docs.columns)
    return once.union(kept.where("__rows > 1").dropDuplicates(["__id", "__hash"]).select(*docs.columns))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
