"""Exact token counts for every prefix of a text that ends with a word.

The counts are built by dynamic programming: the tokens up to a word are those up to
the word before it plus its own. With them, how many tokens a prefix has, and where to
cut a text to fit a budget, are look-ups that never encode the text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.tokens import tokenizer_path, worker_tokenizer
from driftwood.sources.tables import read_table

TOKEN_LIMIT = 2048


def token_prefixes(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """For each document its UTF-8 size and its ``prefix_ends`` and ``prefix_tokens``, in step.

    ``prefix_ends`` holds the code points up to the end of each word (words are cut at
    blanks, tabs and line ends; two breaks in a row leave an empty word), and
    ``prefix_tokens`` the tokens up to there. A null text counts as empty: one prefix
    of no characters and no tokens. Repeated rows are each counted.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_bytes", "prefix_ends", "prefix_tokens"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = worker_tokenizer(tokenizer_path(tokenizer_dir))
        for batch in batches:
            for part in slices(batch):
                ends, tokens, sizes = [], [], []
                for text in part.column("text").to_pylist():
                    words = words_of.words(text or "")
                    lengths = np.fromiter(map(len, words), np.int32, len(words))
                    ids = map(len, map(words_of.__getitem__, words))
                    ends.append(np.cumsum(lengths + 1, dtype=np.int32) - 1)
                    tokens.append(np.cumsum(np.fromiter(ids, np.int32, len(words)) // 4, dtype=np.int32))
                    sizes.append(len(words))
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in (ends, tokens)]
                n_bytes = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), n_bytes, *lists], names=names)

    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, prefix_ends array<int>, prefix_tokens array<int>")


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """A batch in parts of a few hundred rows, so that what is made of it stays small."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def total_tokens(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_tokens, -1)


def budget_end(prefix_ends: Column, prefix_tokens: Column, budget: int) -> Column:
    """Code points of the longest prefix of whole words that has at most ``budget`` tokens."""
    fitting = F.size(F.filter(prefix_tokens, lambda n: n <= budget))
    return F.when(fitting > 0, F.get(prefix_ends, fitting - 1)).otherwise(0)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 2,048 tokens."""
    counted = token_prefixes(read_table(spark, data_dir, "documents"))
    n_tokens = total_tokens(F.col("prefix_tokens")).cast("long")
    return counted.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > TOKEN_LIMIT).alias("over_limit"))
