"""Finding benchmark texts inside documents, also when their passages are reordered.

Documents that share a run of words with a benchmark item are compared with it by greedy
string tiling: the longest run of words that both still have free becomes a tile, and so
on down to a least length. Tiles may lie in any order, so the share of the item that
they cover does not drop when its sentences are moved about.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.token_counts import slices
from driftwood.sources.tables import read_table

LEAST_TILE = 5
LEAST_COVER = 0.8
ITEMS_PER_BLOCK = 20_000

_WORD = re.compile(r"[^\W_]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def rolling_hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hashes of every run of ``width`` ids."""
    n = len(ids) - width + 1
    hashes = np.zeros(max(n, 0), np.uint64)
    for k in range(width if n > 0 else 0):
        hashes = hashes * _BASE + ids[k : k + n].astype(np.uint64) + np.uint64(1)
    return hashes


def greedy_tiles(item: list[int], doc: list[int], seeds: list[tuple[int, int]], least: int) -> list[tuple[int, int, int]]:
    """(start in item, start in document, words) of tiles, longest first, none overlapping.

    ``seeds`` are the places where a run of ``least`` words of the item is in the document.
    """
    free_item, free_doc, tiles = [True] * len(item), [True] * len(doc), []
    while True:
        longest, found = least, []
        for i, j in seeds:
            n = 0
            while (i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n]
                   and free_item[i + n] and free_doc[j + n]):
                n += 1
            if n > longest:
                longest, found = n, []
            if n == longest:
                found.append((i, j))
        if not found:
            return tiles
        for i, j in found:
            if all(free_item[i : i + longest]) and all(free_doc[j : j + longest]):
                free_item[i : i + longest] = free_doc[j : j + longest] = [False] * longest
                tiles.append((i, j, longest))
        seeds = [(i, j) for i, j in seeds if free_item[i] and free_doc[j]]


class ItemIndex:
    """The benchmark items of one block as word numbers, and where each of their runs occurs."""

    def __init__(self, items: list[tuple[int, str]], least: int):
        self.numbers: dict[str, int] = {}
        self.items = {}
        runs = defaultdict(lambda: defaultdict(list))
        for key, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in _WORD.findall(text.lower())]
            if words:
                self.items[key] = words
                width = min(least, len(words))
                for i, h in enumerate(rolling_hashes(np.array(words), width).tolist()):
                    runs[width][h].append((key, i))
        self.runs = {width: dict(places) for width, places in runs.items()}
        self.sorted = {width: np.array(sorted(places), np.uint64) for width, places in runs.items()}

    def matches(self, texts: list[str | None], least_cover: float) -> Iterator[tuple[int, int, float, list[tuple[int, int, int]]]]:
        """(place of the text, item, cover, tiles) of every pair with enough of the item covered."""
        words = [_WORD.findall((text or "").lower()) for text in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ids = np.fromiter(map(self.numbers.get, chain.from_iterable(words), repeat(0)), np.int64, int(sizes.sum()))
        starts = np.concatenate([[0], np.cumsum(sizes)])
        pairs = defaultdict(list)
        for width, known in self.sorted.items():
            hashes = rolling_hashes(ids, width)
            unknown = np.concatenate([[0], np.cumsum(ids == 0)])
            at = np.flatnonzero(unknown[width:] == unknown[: len(hashes)]) if len(hashes) else np.zeros(0, np.int64)
            at = at[known[np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)] == hashes[at]]
            rows = np.searchsorted(starts, at, "right") - 1
            inside = at + width <= starts[rows + 1]
            for row, j in zip(rows[inside].tolist(), at[inside].tolist()):
                for key, i in self.runs[width][int(hashes[j])]:
                    pairs[row, key].append((i, j - int(starts[row])))
        for (row, key), seeds in sorted(pairs.items()):
            item = self.items[key]
            width = min(LEAST_TILE, len(item))
            if len({i + k for i, _ in seeds for k in range(width)}) < least_cover * len(item):
                continue  # tiles cover no word that is in no seed
            doc = ids[starts[row] : starts[row + 1]].tolist()
            tiles = greedy_tiles(item, doc, seeds, width)
            cover = sum(n for _, _, n in tiles) / len(item)
            if cover >= least_cover:
                yield row, key, cover, tiles


def find_benchmark_texts(
    docs: DataFrame, benchmark: DataFrame, least_cover: float = LEAST_COVER, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """``doc_id``, ``item_id``, ``cover`` and ``tiles`` for each item that a document mostly contains.

    ``cover`` is the share of the item's words in tiles of at least ``LEAST_TILE`` words
    (an item shorter than that must match whole). Words are runs of letters and digits,
    compared without case. Items without a word match nothing; one without an id is
    reported with a null ``item_id``. The benchmark is sent to the tasks in blocks of
    ``items_per_block``, each of which reads all documents once. A repeated document is
    reported once for each of its rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, cover double, tiles array<struct<item_start: int, doc_start: int, words: int>>"
    context, found = docs.sparkSession.sparkContext, docs.sparkSession.createDataFrame([], schema)
    tile = pa.struct([("item_start", pa.int32()), ("doc_start", pa.int32()), ("words", pa.int32())])
    names = ["doc_id", "item_id", "cover", "tiles"]
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    for block in batched(items.toLocalIterator(), items_per_block):
        ids, item_texts = zip(*block)
        index = context.broadcast((ids, ItemIndex(list(enumerate(item_texts)), LEAST_TILE)))

        def compare(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            ids, known = index.value
            for batch in batches:
                for part in slices(batch):
                    rows = list(known.matches(part.column("text").to_pylist(), least_cover))
                    places, keys, covers, tiles = zip(*rows) if rows else ([], [], [], [])
                    tiles = [[dict(zip(("item_start", "doc_start", "words"), t)) for t in ts] for ts in tiles]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(places, pa.int64())), pa.array([ids[k] for k in keys], pa.int64()),
                         pa.array(covers, pa.float64()), pa.array(tiles, pa.list_(tile))], names=names)

        found = found.union(docs.select("doc_id", "text").mapInArrow(compare, schema))
    return found


def without_benchmark_texts(docs: DataFrame, benchmark: DataFrame, least_cover: float = LEAST_COVER) -> DataFrame:
    """The rows of ``docs``, with all their columns, that contain no benchmark item."""
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")
    found = find_benchmark_texts(keyed, benchmark, least_cover).select(
        F.col("doc_id.doc_id").alias("__id"), F.col("doc_id.text_hash").alias("__hash")).distinct()
    same = docs.doc_id.eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash"))
    return docs.join(found, same, "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share covered and the matching runs."""
    return find_benchmark_texts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
