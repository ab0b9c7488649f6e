"""Fetch the body at every URL of a column, in parallel, with an error per failed row.

Fetching is I/O, not computation, so it is the one operator that runs Python on
the executors: ``mapInPandas`` hands each task Arrow batches of URLs and a small
thread pool per task keeps several requests in flight. One failed URL records
its error and the rest of the batch carries on. ``file://`` URLs are read from
the file system (their query string, meaningless for files, is ignored), which
lets a folder of saved documents stand in for a live endpoint.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

DEFAULT_TIMEOUT = 10.0
DEFAULT_THREADS = 8


def _fetch_one(url: str | None, timeout: float) -> tuple[str | None, str | None]:
    import urllib.parse
    import urllib.request

    if url is None:
        return None, "null url"
    try:
        if url.startswith("file:"):
            parsed = urllib.parse.urlsplit(url)
            path = urllib.request.url2pathname(parsed.path)
            with open(path, encoding="utf-8", newline="") as fh:
                return fh.read(), None
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            charset = resp.headers.get_content_charset() or "utf-8"
            return resp.read().decode(charset, errors="replace"), None
    except Exception as exc:  # every failure is data: it becomes this row's error
        return None, f"{type(exc).__name__}: {exc}"


def fetch_documents(
    df: DataFrame,
    url_col: str = "url",
    keep: Sequence[str] = (),
    partitions: int | None = None,
    timeout: float = DEFAULT_TIMEOUT,
    threads: int = DEFAULT_THREADS,
) -> DataFrame:
    """Add ``body`` and ``error`` for each row's URL; exactly one of them is non-NULL.

    ``partitions`` spreads the URLs over that many tasks first (a round-robin
    repartition), so one large input split does not serialise the fetches.
    """
    src = df.select(*keep, url_col)
    if partitions:
        src = src.repartition(partitions)
    schema = StructType(
        list(src.schema.fields)
        + [StructField("body", StringType()), StructField("error", StringType())]
    )

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in batches:
                urls = batch[url_col].tolist()
                results = list(pool.map(lambda u: _fetch_one(u, timeout), urls))
                batch = batch.copy()
                batch["body"] = [r[0] for r in results]
                batch["error"] = [r[1] for r in results]
                yield batch

    return src.mapInPandas(fetch, schema)


def fetch_each_once(urls: DataFrame, partitions: int | None = None, timeout: float = DEFAULT_TIMEOUT,
                    threads: int = DEFAULT_THREADS) -> DataFrame:
    """``url``, ``body`` and ``error`` of every distinct value of the column ``url``.

    Rows that share a URL are reduced to one before anything is fetched, which also keeps
    their documents alike. Write the result down before using it twice.
    """
    return fetch_documents(urls.select("url").distinct(), partitions=partitions, timeout=timeout, threads=threads)
