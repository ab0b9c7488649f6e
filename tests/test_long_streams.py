"""Streams that are stopped, fed again and run for many micro-batches. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from driftwood.functions import documents
from driftwood.operators import posts as post_ops
from driftwood.sources.topic import MESSAGE_SCHEMA, publish
from driftwood.streaming.archive import archive_topic
from driftwood.streaming.backlog import BacklogDrain
from driftwood.streaming.compaction import DailyPosts, run_daily_posts
from driftwood.streaming.ingest import PostStore
from driftwood.streaming.live import LiveFeed
from driftwood.streaming.publish import SNAPSHOT_SCHEMA
from driftwood.streaming.trending import TrendingPosts
from driftwood.streaming.versions import VersionedTable

START = dt.datetime(2026, 3, 2)


def message(seq, post, score, hours=0.0, author="ann"):
    value = json.dumps({"by": author, "id": post, "score": score}) if post else "broken"
    return seq, START + dt.timedelta(hours=hours), None, value


def add(spark, topic, rows):
    publish(spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1), str(topic))


def parquet_files(folder):
    return sum(name.endswith(".parquet") for _, _, names in os.walk(folder) for name in names)


def test_versioned_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), slots=3)
    assert table.read() is None and table.newest() is None
    for version in (1, 2, 5, 5, 9):
        before = table.read(before=version)
        rows = spark.range(version) if before is None else before.union(spark.range(version, version + 1))
        table.write(rows.distinct().coalesce(1), version)
    assert sorted(table.versions()) == [2, 5, 9] and parquet_files(tmp_path) == 3
    assert sorted(r.id for r in table.read().collect()) == [0, 2, 5, 9]
    os.remove(f"{tmp_path}/slot={table.versions()[9]}/_SUCCESS")  # as if the write had not ended
    assert table.newest() == 5 and sorted(r.id for r in table.read().collect()) == [0, 2, 5]
    table.write(spark.range(0), 10)
    assert table.newest() == 5


def test_daily_versions_over_many_batches(spark, tmp_path):
    topic, seq, files = tmp_path / "topic", 0, []
    rows = []
    for day in range(3):
        for part in range(4):
            rows.append([message(seq + k, 1 + (seq + k) % (5 + day), seq + k, 24 * day + part) for k in range(3)])
            seq += 3
    rows[5].append(message(seq, None, 0, 30))
    store = DailyPosts(spark, str(tmp_path / "store"), fold_every=2)
    for k, part in enumerate(rows):
        add(spark, topic, part)
        run_daily_posts(spark, store, str(topic), str(tmp_path / "checkpoint"), close=k == len(rows) - 1)
        store = DailyPosts(spark, str(tmp_path / "store"), fold_every=2)  # as after a restart
        files.append(parquet_files(tmp_path / "store"))
    plain, expected = {}, []
    for day in range(3):
        old = dict(plain)
        for s, _, _, value in sum(rows[4 * day : 4 * day + 4], []):
            if value != "broken":
                plain[json.loads(value)["id"]] = json.loads(value)["score"]
        expected.append((START.date() + dt.timedelta(days=day), len(plain), len(plain.keys() - old), sum(plain[k] != old[k] for k in old), sum(plain.values())))
    assert [tuple(r) for r in store.log().orderBy("day").collect()] == expected
    assert {r.id: r.score for r in store.posts().collect()} == plain
    store.close()
    assert store.log().count() == 3
    assert max(files[6:]) <= max(files[:6]) + 8


def test_archive_adds_no_copies(spark, tmp_path):
    topic, archive = tmp_path / "topic", str(tmp_path / "archive")
    rows = [message(k, 1 + k, k, k) for k in range(40)]
    for checkpoint, part in (("a", rows[:30]), ("a", rows[20:]), ("b", rows[:3])):
        add(spark, topic, part)
        found = archive_topic(spark, str(topic), archive, str(tmp_path / checkpoint))
    got = sorted(tuple(r) for r in found.collect())
    assert got == [(s, ts, ts.date(), key, value) for s, ts, key, value in rows]


def test_backlog_in_ranges(spark, tmp_path):
    topic = tmp_path / "topic"
    add(spark, topic, [message(s, 1 + s % 4 if s != 12 else None, s) for s in (7, 8, 12, 16, 17, 40, 41)])

    def job():
        store = PostStore(spark, str(tmp_path / "tables"), "driftwood_backlog_test", f"t{os.getpid()}")
        return BacklogDrain(spark, store, str(topic), str(tmp_path / "drain"), span=10)

    def stop(epoch):
        if epoch == 1:
            raise RuntimeError("stopped after the writes of a batch")

    drain = job()
    drain.plan()
    with pytest.raises(StreamingQueryException):
        drain.run(stop)
    drain = job()
    drain.run()
    assert [tuple(r) for r in drain.metrics().orderBy("batch").collect()] == [(0, 7, 16, 4, 31 / 3, 25), (1, 17, 17, 1, 17.0, 24), (3, 40, 41, 2, 40.5, 0)]
    add(spark, topic, [message(50, 9, 5)])
    drain.plan()
    drain.run()
    assert drain.metrics().count() == 4 and drain.metrics().where("batch = 4 and lag = 0").count() == 1
    assert {(r.id, r.score) for r in drain.store.posts().collect()} == {(1, 40), (2, 41), (4, 7), (9, 5)}


def test_backlog_ranges_are_those_with_messages(spark, tmp_path):
    # Gaps, a repeated offset, offsets below 0 and a second plan that starts inside a span counted from 0.
    parts, expected = [(-13, -4, -3, 6, 6, 7, 40, 57), (8, 66, 67, 68, 90)], set()
    drain = BacklogDrain(spark, None, str(tmp_path / "topic"), str(tmp_path / "drain"), span=10)
    for part in parts:
        add(spark, tmp_path / "topic", [message(s, 1, s) for s in part])
        after = max((upto for _, _, upto, _ in expected), default=min(part))
        numbers = {(s + 13) // 10 for s in part if s >= after}
        expected |= {(n, 10 * n - 13, 10 * n - 3, max(part)) for n in numbers}
        for _ in range(2):  # planned again, nothing is added
            drain.plan()
            assert sorted(tuple(r) for r in spark.read.parquet(drain.ranges).collect()) == sorted(expected)


def test_backlog_decodes_each_range_once(spark, tmp_path, monkeypatch):
    decode, calls = documents.decode_post_columns, []

    def counted(*args):
        calls.append(args)
        return decode(*args)

    monkeypatch.setattr(documents, "decode_post_columns", counted)
    rows = [message(0, 1, 5), message(1, None, 0), (2, START, None, None), message(3, 2, 9, author=None), message(12, None, 0), message(25, 1, 7), message(25, 1, 7)]
    add(spark, tmp_path / "topic", rows)
    store = PostStore(spark, str(tmp_path / "tables"), "driftwood_backlog_test", "decoded_once")
    drain = BacklogDrain(spark, store, str(tmp_path / "topic"), str(tmp_path / "drain"), span=10)
    drain.plan()
    drain.run()
    assert [tuple(r) for r in drain.metrics().orderBy("batch").collect()] == [(0, 0, 3, 4, 7.0, 22), (1, 12, 12, 1, None, 13), (2, 25, 25, 2, 7.0, 0)]
    assert len(calls) == 3


def test_live_feed_publishes_each_poll_once(spark, tmp_path):
    for item, body in {1: '{\r\n"id" : 1}', 2: "null"}.items():
        (tmp_path / f"{item}.json").write_text(body, newline="")

    def poll(n, producer="p", body="[1, 2, 3, 1]"):
        return n, producer, START + dt.timedelta(minutes=n % 50), body

    def run(rows):
        spark.createDataFrame(rows, SNAPSHOT_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "polls"))
        feed = LiveFeed(spark, str(tmp_path / "feed"), f"file://{tmp_path}/")
        feed.run(str(tmp_path / "polls")).awaitTermination()
        return feed

    run([poll(0), poll(0), poll(40_000), poll(3, "q", "[1"), poll(9, "q")])
    (tmp_path / "3.json").write_text('{"id":3}')
    feed = run([poll(0), poll(40_000), poll(40_001), poll(0, "q")])
    feed = run([poll(9, "q"), poll(0, "q")])
    rows = feed.outcomes().collect()
    assert len(rows) == 5 * 4 and {(r.producer, r.poll) for r in rows} == {("p", 0), ("p", 40_000), ("p", 40_001), ("q", 9), ("q", 0)}
    first = sorted((r.rank, r.id, r.status, r.value) for r in rows if (r.producer, r.poll) == ("p", 0))
    assert first == [(0, 1, "published", '{"id" : 1}'), (1, 2, "published", "null"), (2, 3, "failed", None), (3, 1, "published", '{"id" : 1}')]
    assert all((r.error is None) == (r.status == "published") for r in rows)
    published = spark.read.parquet(str(tmp_path / "feed" / "topic"))
    assert published.count() == sum(r.status == "published" for r in rows) and published.select("seq").distinct().count() == published.count()


def test_trending_posts_are_the_same_in_any_batches(spark, tmp_path):
    scores = [(1, 10, 0), (2, 5, 0), (1, 15, 0), (3, 7, 1), (1, 12, 1), (2, 9, 1), (1, 20, 1), (1, 18, 1), (2, 1, 2), (4, 3, 4), (4, 8, 4), (3, 9, 4), (4, 2, 4)]
    rows = [message(seq, post, score, hour + seq / 100) for seq, (post, score, hour) in enumerate(scores)]
    rows += [(99, START + dt.timedelta(hours=5), None, '{"by":"x","score":5}'), (100, START + dt.timedelta(hours=5), None, '{"by":"x","id":1,"score":null}')]
    expected = [(0, 1, 1, 5, 15), (1, 1, 2, 4, 9), (1, 2, 1, 3, 18), (4, 1, 3, 2, 9)]
    for name, size in (("one", len(rows)), ("many", 4)):
        for k in range(0, len(rows), size):
            add(spark, tmp_path / name, rows[k : k + size])
            trending = TrendingPosts(spark, str(tmp_path / f"{name}-table"))  # a new object: as after a restart
            trending.run(str(tmp_path / name)).awaitTermination()
        found = trending.table().orderBy("hour", "rank").collect()
        assert [((r.hour - START).seconds // 3600, r.rank, r.id, r.gain, r.score) for r in found] == expected
    trending.write_batch(spark.createDataFrame(rows[12:], MESSAGE_SCHEMA), 3)  # the last micro-batch again
    assert trending.table().count() == 4


def test_trending_lists_are_made_by_many_tasks(spark, tmp_path, monkeypatch):
    trending, plans = TrendingPosts(spark, str(tmp_path)), []
    write = trending.lists.write

    def planned(lists, version):
        plans.append(lists._jdf.queryExecution().optimizedPlan().toString())
        write(lists, version)

    monkeypatch.setattr(trending.lists, "write", planned)
    rows = [message(seq, seq % 5, seq, seq // 10) for seq in range(1, 100)]
    trending.write_batch(spark.createDataFrame(rows, MESSAGE_SCHEMA), 0)
    # "Repartition 1, false" draws all steps back to the last shuffle into one task.
    assert len(plans) == 1 and "Repartition 1, false" not in plans[0]
    assert parquet_files(tmp_path / "lists") == 1
    assert trending.table().select("hour").distinct().count() == 10


@pytest.mark.parametrize("owner, step", [(PostStore, "_changes"), (post_ops, "latest_posts"), (post_ops, "batch_score_totals")])
def test_store_caches_no_text_of_stored_messages(spark, tmp_path, monkeypatch, owner, step):
    made, seen = getattr(owner, step), []

    def watched(*args):
        seen.extend(a for a in args if isinstance(a, DataFrame))
        return made(*args)

    monkeypatch.setattr(owner, step, watched)
    store = PostStore(spark, str(tmp_path), "driftwood_cached", f"cached_{step}", track_changes=True)
    store.create()
    rows = [message(0, 1, 5), message(1, None, 0), message(2, 1, 7), message(3, 2, 9, author=None), message(4, 1, 7)]
    store.write_batch(spark.createDataFrame(rows, MESSAGE_SCHEMA), 0)
    cached = seen[0]
    assert not {"kids", "title", "url"} & set(cached.columns)
    assert {r.seq: r.value for r in cached.collect()} == {0: None, 1: rows[1][3], 2: None, 3: rows[3][3], 4: None}
    assert {(r.seq, r.value) for r in store.rejects().collect()} == {(1, rows[1][3]), (3, rows[3][3])}
    assert [(r.id, r.author, r.score) for r in store.posts().collect()] == [(1, "ann", 7)]
    assert {(r.seq, r.score, r.prev_score) for r in store.changes().collect()} == {(0, 5, None), (2, 7, 5)}
    assert {(r.total, r["count"]) for r in store.metrics().collect()} == {(28.0, 4)}


def test_store_fills_its_cache_before_jobs_share_it(spark, tmp_path, monkeypatch):
    write, cached, context = PostStore._overwrite, {}, spark.sparkContext._jsc.sc()
    others = {info.id() for info in context.getRDDStorageInfo()}

    def watched(store, df, kind, epoch):
        cached[kind] = sum(info.numCachedPartitions() for info in context.getRDDStorageInfo() if info.id() not in others)
        write(store, df, kind, epoch)

    monkeypatch.setattr(PostStore, "_overwrite", watched)
    store = PostStore(spark, str(tmp_path), "driftwood_cached", "cached_once", track_changes=True)
    store.create()
    batch = spark.createDataFrame([message(k, k % 3, k) for k in range(30)], MESSAGE_SCHEMA).repartition(3)
    store.write_batch(batch, 0)
    assert cached.pop("rejects") == 0
    assert set(cached) == {"changes", "posts", "metrics"} and min(cached.values()) >= 1
    assert len(set(cached.values())) == 1  # all of it, so no later job decodes messages
