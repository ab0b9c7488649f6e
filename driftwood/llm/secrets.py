"""Finding passwords, keys and other random strings in texts.

Three patterns find what is written in a known form. Beyond them, a token-efficiency
test finds random strings of any form: a vocabulary learned from prose and code needs
about one token for every two or three characters of a word or an identifier, but far
more for random characters.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.token_counts import slices
from driftwood.sources.tables import read_table

# Kinds in the order in which spans with the same start are listed.
ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

RANDOM_LENGTH = 16
CHARACTERS_PER_TOKEN = 2.0
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{RANDOM_LENGTH},}}={{0,2}}")
_DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)  # hex digits of MD5, SHA-1 and the SHA-2 and SHA-3 family
# Names or numbers joined by separators: paths, dates, slugs, snake_case1
_IDENTIFIER = re.compile(r"[/_-]*([A-Za-z]+[0-9]{0,4}|[0-9]+)([/_-]+([A-Za-z]+[0-9]{0,4}|[0-9]+))*[/_-]*")
_HEX_ONLY = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
_NAME = re.compile(r"[A-Za-z]{2,}[0-9]{0,4}")
NAMES_LENGTH = 12  # shorter names tell too little together

# The vocabulary's own rule for splitting text.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks:
        pairs = (line.split() for line in ranks)
        return tiktoken.Encoding(
            "prose", pat_str=_SPLIT, mergeable_ranks={base64.b64decode(t): int(n) for t, n in pairs}, special_tokens={})


def is_random(text: str, encoding: tiktoken.Encoding) -> bool:
    """Whether a string is no number, digest or UUID, and needs many tokens.

    In an identifier only its names count: all of them together, and each that is as long
    as a random string.
    """
    if text.isdigit() or _UUID.fullmatch(text) or len(text) in _DIGEST_LENGTHS and _HEX_ONLY.fullmatch(text):
        return False
    if not _IDENTIFIER.fullmatch(text):
        return len(text) < CHARACTERS_PER_TOKEN * len(encoding.encode_ordinary(text))
    names = [(len(name), len(encoding.encode_ordinary(name))) for name in _NAME.findall(text)]
    together = sum(n for n, _ in names), sum(tokens for _, tokens in names)
    return any(n < CHARACTERS_PER_TOKEN * tokens for n, tokens in [x for x in names if x[0] >= RANDOM_LENGTH] + [together] * (together[0] >= NAMES_LENGTH))


def spans_in(text: str, encoding: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of every secret, in order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known, k, reach = sorted(found), 0, 0  # reach: how far the known spans go that start before a candidate's end
    for m in _CANDIDATE.finditer(text):
        while k < len(known) and known[k][0] < m.end():
            k, reach = k + 1, max(reach, known[k][2])
        if reach <= m.start() and is_random(m[0], encoding):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def find_secrets(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points, end exclusive) of every document.

    Spans are sorted by start, then kind as in KINDS; spans of different kinds may
    overlap, but a ``random`` one never overlaps another. A null or empty text has
    none. Repeated rows are each searched.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        for batch in batches:
            for part in slices(batch):
                spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans_in(text or "", encoding)]
                         for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(spans, pa.list_(span))], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, spans array<struct<kind: string, start: int, end: int>>")


def mask_secrets(docs: DataFrame, mask: str = "[secret]", tokenizer_dir: str | None = None) -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``mask``.

    Overlapping spans are replaced together. Texts without secrets, null ones included,
    stay as they are.
    """
    at = docs.columns.index("text")

    def hide(text: str | None, encoding: tiktoken.Encoding) -> str | None:
        kept, end = [], 0
        for start, _, stop in spans_in(text or "", encoding):
            if start >= end:
                kept += [text[end:start], mask]
            end = max(end, stop)
        return "".join([*kept, text[end:]]) if kept else text

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        for batch in batches:
            for part in slices(batch):
                columns = part.columns
                columns[at] = pa.array([hide(x, encoding) for x in columns[at].to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays(columns, names=part.schema.names)

    return docs.mapInArrow(rewrite, docs.schema)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each written form, where, and all spans found."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    written = F.filter("spans", lambda s: s["kind"] != RANDOM)
    return found.select(
        "doc_id", number(ASSIGN).alias("n_assign"), number(ACCESS).alias("n_access"), number(HEX).alias("n_hex"),
        F.sha2(span_list(written), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
