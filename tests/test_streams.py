"""Streaming jobs: each drained stream must equal the batch answer over the same table."""

from __future__ import annotations

import datetime as dt

import pytest
import support

from driftwood.plans import feed_sql, lists_sql, streams
from driftwood.sources.topic import MESSAGE_SCHEMA
from driftwood.sources.topic import publish as publish_topic
from driftwood.streaming import publish, windows


def _compare(df, con, sql):
    support.assert_same_rows(support.spark_rows(df), support.duck_rows(con, sql, df.columns))


def test_post_stream_ingest_matches_latest_state(spark):
    path = support.data_dir("sf0.01")
    df = streams.post_stream_ingest(spark, path)
    con = support.duck(path)
    _compare(df, con, feed_sql.POST_STREAM_INGEST_SQL)


def test_post_change_log_stream_matches_batch(spark):
    path = support.data_dir("odd")
    df = streams.post_change_log(spark, path)
    _compare(df, support.duck(path), feed_sql.POST_CHANGE_LOG_SQL)


@pytest.mark.parametrize("job, sql", [
    (streams.backlog_drain_job, feed_sql.BACKLOG_DRAIN_SQL), (streams.store_compaction_job, feed_sql.STORE_COMPACTION_SQL),
    (streams.trending_posts_job, feed_sql.TRENDING_POSTS_SQL)])
def test_drained_jobs(spark, job, sql):
    path = support.data_dir("odd")
    _compare(job(spark, path), support.duck(path), sql)


def test_message_archive_round_trip(spark):
    path = support.data_dir("odd")
    df = streams.message_archive(spark, path)
    _compare(df, support.duck(path), feed_sql.MESSAGE_ARCHIVE_SQL)


def test_stream_hourly_status_counts(spark):
    path = support.data_dir("sf0.01")
    df = streams.stream_hourly_status_counts(spark, path)
    _compare(df, support.duck(path), feed_sql.STREAM_HOURLY_STATUS_COUNTS_SQL)


def test_feed_publish_job(spark):
    path = support.data_dir("sf0.01")
    df = streams.feed_publish_job(spark, path)
    _compare(df, support.duck(path), lists_sql.FEED_PUBLISH_JOB_SQL)


def test_feed_end_to_end(spark):
    path = support.data_dir("sf0.01")
    df = streams.feed_end_to_end(spark, path)
    published = streams.feed_publish_job(spark, path)
    from driftwood.operators import posts as post_ops
    from pyspark.sql import functions as F
    msgs = published.select(F.lit(0).cast("long").alias("seq"), F.current_timestamp().alias("ts"), "value")
    expected = post_ops.storable(post_ops.decode_messages(msgs)).select("id", "author", "score").distinct()
    support.assert_same_rows(support.spark_rows(df), support.spark_rows(expected, df.columns))


def test_running_avg_from_stream_store(spark):
    path = support.data_dir("odd")
    df = streams.running_avg_score(spark, path)
    _compare(df, support.duck(path), feed_sql.RUNNING_AVG_SCORE_SQL)


def test_hourly_counts_are_the_same_when_run_again(spark, tmp_path):
    topic = support.data_dir("odd") + "/feed_messages.parquet"
    runs = [support.spark_rows(windows.hourly_status_counts(spark, topic, f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
            for _ in range(2)]
    support.assert_same_rows(*runs)


def test_hourly_counts_have_every_message_of_files_out_of_order(spark, tmp_path):
    # Made-up messages, one file for each day; the newest day was finished first.
    for day in (9, 2, 5, 3):
        rows = [(day * 100 + hour, dt.datetime(2026, 3, day, hour, 30), "k", None) for hour in range(24)]
        publish_topic(spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1), f"{tmp_path}/topic")
    counts = windows.hourly_status_counts(
        spark, f"{tmp_path}/topic", f"{tmp_path}/out", f"{tmp_path}/checkpoint", files_per_batch=1)
    assert [r.messages for r in counts.collect()] == [1] * 96


def test_published_messages_are_in_the_order_of_polls(spark):
    # Made-up polls of three items, two of them in the same microsecond.
    polls = spark.createDataFrame(
        [(0, p, dt.datetime(2026, 3, 2, 0, 0, s), "[3, 1, 2]") for p, s in (("a", 5), ("b", 5), ("c", 1))],
        publish.SNAPSHOT_SCHEMA)
    items = spark.createDataFrame([(1, "{}"), (2, None), (3, "{}")], "id long, body string")
    messages, errors = publish.split_messages(publish.page_documents(polls, items, page_size=3), epoch=2)
    got = [(r.producer, r.rank, r.seq - 2 * publish.EPOCH_SEQS) for r in messages.orderBy("seq").collect()]
    assert got == [("c", 0, 0), ("c", 1, 1), ("a", 0, 3), ("a", 1, 4), ("b", 0, 6), ("b", 1, 7)]
    assert errors.count() == 3
