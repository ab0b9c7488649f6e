"""Chunked order-dependent operators against brute force, with chunks small enough to split keys.

The inputs are random rows made up for the tests, with one hot key holding a
third of them.
"""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from driftwood.operators.sequence import previous_in_key, running_sums, top_k, with_positions
from driftwood.sources.fetch import fetch_documents
from driftwood.sources.jdbc import jdbc_options


def _rows(seed: int, n: int = 300):
    rng = random.Random(seed)
    seqs = rng.sample(range(n * 5), n)
    rows = []
    for s in seqs:
        key = 7 if rng.random() < 1 / 3 else rng.randrange(20)
        rows.append((s, key, rng.randrange(-50, 50), rng.choice(["a", "b", None])))
    return rows


@pytest.mark.parametrize("seed,width", [(1, 3), (2, 17), (3, 1000)])
def test_previous_in_key_matches_brute_force(spark, seed, width):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "seq bigint, k bigint, v int, w string")
    got = {r.seq: (r.prev_v, r.prev_w)
           for r in previous_in_key(df, ["k"], "seq", ["v", "w"], width).collect()}
    expected = {}
    last = {}
    for s, k, v, w in sorted(rows):
        expected[s] = last.get(k, (None, None))
        last[k] = (v, w)
    assert got == expected


@pytest.mark.parametrize("width", [1, 4, 50])
def test_running_sums_matches_brute_force(spark, width):
    rng = random.Random(width)
    rows = [(b, float(rng.randrange(100)), rng.randrange(1, 5)) for b in rng.sample(range(400), 120)]
    df = spark.createDataFrame(rows, "batch_id bigint, total double, count bigint")
    got = {r.batch_id: (r.cum_total, r.cum_count)
           for r in running_sums(df, "batch_id", ["total", "count"], width).collect()}
    acc_t = acc_c = 0
    expected = {}
    for b, t, c in sorted(rows):
        acc_t += t
        acc_c += c
        expected[b] = (acc_t, acc_c)
    assert got == expected


def test_positions_and_top_k(spark):
    rng = random.Random(5)
    rows = [(f"t{i}", rng.randrange(10)) for i in range(200)] + [(None, 3)]
    df = spark.createDataFrame(rows, "name string, n bigint")
    order = [F.col("n").desc(), F.col("name").asc_nulls_last()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    got = sorted(with_positions(df, order, partitions=7).collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, len(rows) + 1))
    assert [(r.name, r.n) for r in got] == expected
    top = top_k(df, order, 5).collect()
    assert [(r.rank, r.name, r.n) for r in top] == [(i + 1, *expected[i]) for i in range(5)]


def test_positions_are_unique_with_columns_outside_the_order(spark):
    df = spark.range(200_000, numPartitions=6).select(F.hash("id").alias("h"), "id", F.repeat(F.lit("x"), 20).alias("extra"))
    numbered = with_positions(df, [F.col("h"), F.col("id")], partitions=9)
    row = numbered.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(row) == (200_000, 1, 200_000)


def test_fetch_reads_file_urls_and_records_errors(spark):
    folder = tempfile.mkdtemp(prefix="run-fetch-")
    for i in range(3):
        with open(os.path.join(folder, f"{i}.json"), "w", encoding="utf-8") as fh:
            fh.write(f'{{"id": {i}}}')
    urls = [(i, f"file://{folder}/{i}.json?print=pretty") for i in range(4)] + [(9, None)]
    df = spark.createDataFrame(urls, "id bigint, url string")
    out = {r.id: (r.body, r.error) for r in fetch_documents(df, keep=("id",), partitions=3).collect()}
    assert out[0] == ('{"id": 0}', None) and out[2] == ('{"id": 2}', None)
    assert out[3][0] is None and "FileNotFoundError" in out[3][1]
    assert out[9] == (None, "null url")


def test_jdbc_options_for_parallel_ranges():
    opts = jdbc_options("jdbc:x://h/db", query="SELECT * FROM t", partition_column="k",
                        lower_bound=0, upper_bound=1000, num_partitions=8)
    assert opts["dbtable"] == "(SELECT * FROM t) AS q"
    assert (opts["partitionColumn"], opts["numPartitions"]) == ("k", "8")
    assert jdbc_options("jdbc:x://h/db", table="t")["dbtable"] == "t"
    assert jdbc_options("jdbc:x://h/db", query="SELECT 1")["query"] == "SELECT 1"
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x://h/db", query="q", table="t")
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x://h/db", table="t", partition_column="k")


def test_kafka_records_map_to_messages(spark):
    import datetime as dt

    from driftwood.operators.posts import decode_messages
    from driftwood.sources.topic import kafka_messages

    # Made-up records in the shape the Kafka source produces.
    rows = [(None, b'{"by":"ana","id":1,"score":5}', "posts", 0, 41, dt.datetime(2026, 3, 2)),
            (b"2", None, "posts", 0, 42, dt.datetime(2026, 3, 2))]
    raw = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    msgs = kafka_messages(raw)
    assert msgs.columns == ["seq", "ts", "key", "value"]
    got = sorted((r.seq, r.key, r.status) for r in
                 decode_messages(msgs, keep=("key",)).collect())
    assert got == [(41, None, "ok"), (42, "2", "null_doc")]


def test_stream_path(spark):
    from driftwood.sources.topic import stream_path

    folder = tempfile.mkdtemp(prefix="run-paths-")
    spark.range(5).write.parquet(os.path.join(folder, "t.parquet"))
    single = os.path.join(folder, "one.parquet")
    spark.range(3).coalesce(1).write.parquet(os.path.join(folder, "tmp"))
    part = [f for f in os.listdir(os.path.join(folder, "tmp")) if f.endswith(".parquet")][0]
    os.link(os.path.join(folder, "tmp", part), single)
    assert stream_path(spark, os.path.join(folder, "t.parquet")) == os.path.join(folder, "t.parquet")
    assert stream_path(spark, single) == single[:-1] + "[t]"
