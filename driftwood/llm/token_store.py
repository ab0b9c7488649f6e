"""Token ids on disk, small and quick to find: planes of ids, compressed, with an index of chunks.

A chunk holds whole documents, some hundred thousand ids or more. Its ids are cut into
blocks of 65,536, and each block is turned on its side: one plane has the lowest byte (or
bit) of every id, the next one the byte above it, and so on. A plane of alike values
compresses far better than ids do one after the other; those above a vocabulary's size are
empty. Chunks are rows of a Parquet table, which Spark writes whole or not at all on any
file system, and the index says which ids and documents each of them holds.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.token_counts import slices
from driftwood.llm.tokens import WordTokenizer
from driftwood.session import run_folder
from driftwood.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 19
PLANE_BITS = 8

# The tokenizer never joins a blank to what stands before it if a letter, digit or mark
# of these ranges follows, so a text may be cut there.
_CUT = re.compile(r" (?=[!-~À-ɏ])")
_UNCUT = re.compile(r" (?![!-~À-ɏ])")
# A run of letters, then perhaps punctuation: two parts for the tokenizer.
_PLAIN = re.compile(r"(\n?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*$%&#)]*)")
# Two such pieces with a line end between them, which is a part of its own.
_BROKEN = re.compile(r"([!-~À-ɏ]+)(\n[!-~À-ɏ]+)")


class BytePairTokenizer(WordTokenizer):
    """Maps a piece of text to its token ids: what stands between two blanks, with a blank before it.

    A piece that begins with a line end has no blank before it.
    """

    def __init__(self, path: str, keep: int = 1_000_000):
        super().__init__(path, keep)
        self.octets = [k.to_bytes(4, "little") for k in range(self.tokenizer.get_vocab_size())]
        self.blank, self.line_end = (chr(self.symbols[ord(c)]) for c in " \n")

    def __missing__(self, piece: str) -> bytes:
        plain = _PLAIN.fullmatch(piece)
        if plain is None:
            broken = _BROKEN.fullmatch(piece)
            if broken:
                return self[broken[1]] + self[broken[2]]
            found = self.whole(piece if piece.startswith("\n") else " " + piece)
        elif plain[2]:
            found = self[plain[1]] + self._marks(plain[2])
        elif piece[0] == "\n":
            found = self._word(self.line_end) + self._word(self._symbols(piece[1:]))
        else:
            found = self._word(self.blank + self._symbols(piece))
        if len(self) < self.keep:
            self[piece] = found
        return found

    def _symbols(self, letters: str) -> str:
        return letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.symbols)

    def _word(self, symbols: str) -> bytes:
        octets = self.octets
        return b"".join([octets[t.id] for t in self.model.tokenize(symbols)])

    def whole(self, text: str) -> bytes:
        """The ids of a text that is not cut."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        first, *others = _CUT.split(text) if _UNCUT.search(text) else text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, others))


@lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> BytePairTokenizer:
    """One tokenizer for each Python process, shared by the tasks that run in it."""
    return BytePairTokenizer(path)


def to_planes(ids: np.ndarray, plane_bits: int = PLANE_BITS) -> list[bytes]:
    """The planes of 32-bit ids, the lowest first: 4 of bytes, or 32 of bits."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if plane_bits == 8:
        return [octets[:, k].tobytes() for k in range(4)]
    bits = np.unpackbits(octets, axis=1, bitorder="little")
    return [np.packbits(bits[:, k], bitorder="little").tobytes() for k in range(32)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids that such planes hold."""
    rows = [np.frombuffer(p, np.uint8) for p in planes]
    if len(planes) == 32:
        bits = np.stack([np.unpackbits(r, count=n, bitorder="little") for r in rows], axis=1)
        return np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    return np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4").ravel()


def pack_ids(ids: np.ndarray, plane_bits: int = PLANE_BITS) -> list[list[bytes]]:
    """The compressed planes of each block of ``ids``."""
    zip_ = zstandard.ZstdCompressor().compress
    return [[zip_(p) for p in to_planes(ids[k : k + BLOCK_IDS], plane_bits)] for k in range(0, len(ids), BLOCK_IDS)]


def unpack_ids(blocks: list[list[bytes]], n: int) -> np.ndarray:
    """The ``n`` ids of a chunk."""
    unzip = zstandard.ZstdDecompressor().decompress
    sizes = [min(BLOCK_IDS, n - k) for k in range(0, n, BLOCK_IDS)]
    return np.concatenate([from_planes([unzip(p) for p in planes], size) for planes, size in zip(blocks, sizes)])


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID, plane_bits: int = PLANE_BITS,
                 chunk_ids: int = CHUNK_IDS) -> None:
    """Write the token ids of every text, each with an end id, in the order of ``doc_id``.

    ``folder`` gets two tables, ``chunks`` and ``index``, and must not hold them yet. Null
    ids come first, and rows that share an id are in the order of a hash of the text. A
    null or empty text has the end id alone.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = end_id.to_bytes(4, "little")
    names = ["part", "chunk", "first_in_part", "n_ids", "doc_ids", "sizes", "blocks"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part = worker_tokenizer(tokenizer_path), TaskContext.get().partitionId()
        chunk, first, held, doc_ids, ids = 0, 0, 0, [], []

        def row() -> pa.RecordBatch:
            blocks = pack_ids(np.frombuffer(b"".join(ids), "<u4"), plane_bits)
            values = (part, chunk, first, held, pa.concat_arrays(doc_ids).to_pylist(), [len(x) // 4 for x in ids], blocks)
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(doc_ids[0].type), pa.list_(pa.int64()),
                     pa.list_(pa.list_(pa.binary())))
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=names)

        for batch in batches:
            for few in slices(batch, 100):
                found = [tokens.encode(text or "") + end for text in few.column("text").to_pylist()]
                doc_ids.append(few.column("doc_id"))
                ids += found
                held += sum(map(len, found)) // 4
                if held >= chunk_ids:
                    yield row()
                    chunk, first, held, doc_ids, ids = chunk + 1, first + held, 0, [], []
        if ids:
            yield row()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    in_order = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    chunks = in_order.mapInArrow(
        encode, f"part int, chunk int, first_in_part long, n_ids long, doc_ids array<{kind}>, sizes array<long>, blocks array<array<binary>>")
    chunks.write.option("compression", "none").parquet(os.path.join(folder, "chunks"))
    written = docs.sparkSession.read.parquet(os.path.join(folder, "chunks"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task that wrote
    starts = written.groupBy("part").agg(F.sum("n_ids").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    index = written.join(starts, "part").select(
        "part", "chunk", (F.col("part_start") + F.col("first_in_part")).alias("start"), "n_ids",
        F.size("doc_ids").alias("n_docs"), F.get("doc_ids", F.lit(0)).alias("first_doc"), F.element_at("doc_ids", -1).alias("last_doc"))
    index.write.parquet(os.path.join(folder, "index"))


def read_tokens(spark: SparkSession, folder: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of the documents written.

    ``ids`` are little-endian unsigned 32-bit integers. With ``start`` or ``end``, only
    documents with an id in that range of the whole sequence are returned, and only the
    chunks that the index names for it are unpacked.
    """
    index = spark.read.parquet(os.path.join(folder, "index"))
    chunks = spark.read.parquet(os.path.join(folder, "chunks"))
    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    first, last = F.lit(start or 0), F.lit(end if end is not None else (1 << 63) - 1)
    wanted = index.where((F.col("start") + F.col("n_ids") > first) & (F.col("start") < last)).select("part", "chunk", "start")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                doc_ids = row.column("doc_ids").flatten()
                sizes = row.column("sizes").flatten().to_numpy()
                ids = unpack_ids(row.column("blocks")[0].as_py(), int(sizes.sum())).tobytes()
                ends = np.cumsum(sizes)
                begins = ends - sizes
                parts = [ids[4 * a : 4 * b] for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(begins + row.column("start")[0].as_py()), pa.array(sizes), pa.array(parts, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    found = chunks.join(wanted, ["part", "chunk"]).select("start", "doc_ids", "sizes", "blocks") \
        .mapInArrow(decode, f"doc_id {kind}, start long, n_tokens long, ids binary")
    return found.where((F.col("start") + F.col("n_tokens") > first) & (F.col("start") < last))


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents, read them back and return each one's place, size and checksum."""
    folder = run_folder(spark, "token_store")
    write_tokens(read_table(spark, data_dir, "documents"), folder, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
