"""Streaming jobs over the input tables, run to completion and read back.

Each function runs a Structured Streaming job over an input table folder or
file (``availableNow``: drain what is there, then stop), with its checkpoint and
outputs in a fresh folder under the session's shared checkpoint folder, and
returns what the job wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from driftwood.operators import posts as post_ops
from driftwood.session import run_folder, sql_name
from driftwood.sources.tables import read_table, table_path
from driftwood.streaming import archive, publish, windows
from driftwood.streaming.backlog import BacklogDrain
from driftwood.streaming.compaction import DailyPosts, run_daily_posts
from driftwood.streaming.ingest import PostStore, run_post_ingest
from driftwood.streaming.trending import TrendingPosts

TOPIC_TABLE = "feed_messages"
SNAPSHOT_TABLE = "list_snapshots"
ITEM_TABLE = "item_docs"
STORE_DATABASE = "driftwood_feed"
# Epochs between snapshots of the resolved posts table in the ingest store.
SNAPSHOT_EVERY = 16


def new_store(spark: SparkSession, job: str, track_changes: bool = False,
              snapshot_every: int = SNAPSHOT_EVERY) -> PostStore:
    folder = run_folder(spark, job)
    return PostStore(
        spark,
        root=os.path.join(folder, "tables"),
        database=STORE_DATABASE,
        prefix=sql_name(os.path.basename(folder)),
        track_changes=track_changes,
        snapshot_every=snapshot_every,
    )


def ingest_topic(spark: SparkSession, topic_path: str, job: str, track_changes: bool = False,
                 files_per_batch: int | None = None) -> PostStore:
    """Run the ingest stream over a topic folder or file until drained; return its store."""
    store = new_store(spark, job, track_changes)
    checkpoint = os.path.join(store.root, "..", "checkpoint")
    run_post_ingest(spark, store, topic_path, os.path.normpath(checkpoint), files_per_batch)
    return store


def post_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts table after the ingest stream has consumed the whole topic."""
    store = ingest_topic(spark, table_path(data_dir, TOPIC_TABLE), "post_stream_ingest")
    return store.posts()


def post_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed the ingest stream emits: ok messages that alter a post."""
    store = ingest_topic(
        spark, table_path(data_dir, TOPIC_TABLE), "post_change_log", track_changes=True
    )
    return store.changes()


def store_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the posts table by a stream, with one version a day; return the log of versions."""
    folder = run_folder(spark, "store_compaction")
    store = DailyPosts(spark, os.path.join(folder, "store"))
    run_daily_posts(spark, store, table_path(data_dir, TOPIC_TABLE), os.path.join(folder, "checkpoint"))
    return store.log()


def backlog_drain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work off the whole topic in micro-batches of 1,000,000 offsets; return their metrics."""
    store = new_store(spark, "backlog_drain")
    drain = BacklogDrain(spark, store, table_path(data_dir, TOPIC_TABLE), os.path.join(store.root, "drain"))
    drain.plan()
    drain.run()
    return drain.metrics()


def trending_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten posts that gained most score in each hour, kept live by a stream."""
    trending = TrendingPosts(spark, os.path.join(run_folder(spark, "trending_posts"), "trending"))
    trending.run(table_path(data_dir, TOPIC_TABLE)).awaitTermination()
    return trending.table()


def message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic into day-partitioned files by a stream; return the archive."""
    folder = run_folder(spark, "message_archive")
    return archive.archive_topic(
        spark,
        table_path(data_dir, TOPIC_TABLE),
        os.path.join(folder, "archive"),
        os.path.join(folder, "checkpoint"),
    )


def stream_hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per UTC hour window and status, counted by a watermarked stream."""
    folder = run_folder(spark, "hourly_status")
    return windows.hourly_status_counts(
        spark,
        table_path(data_dir, TOPIC_TABLE),
        os.path.join(folder, "windows"),
        os.path.join(folder, "checkpoint"),
    )


def publish_pages(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Run the feed publisher stream into a topic folder under ``folder``."""
    items = read_table(spark, data_dir, ITEM_TABLE)
    return publish.publish_feed(
        spark,
        table_path(data_dir, SNAPSHOT_TABLE),
        items,
        os.path.join(folder, "topic"),
        os.path.join(folder, "fetch_errors"),
        os.path.join(folder, "publish_checkpoint"),
    )


def feed_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One published message per page position with a fetched document, per poll."""
    folder = run_folder(spark, "feed_publish")
    published = publish_pages(spark, data_dir, folder)
    return published.select("producer", "poll", "rank", "id", "value")


def feed_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every poll's page, then consume the topic into the posts table."""
    folder = run_folder(spark, "feed_end_to_end")
    publish_pages(spark, data_dir, folder)
    store = ingest_topic(spark, os.path.join(folder, "topic"), "feed_end_to_end_ingest")
    return store.posts()


def running_avg_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative average after each 2-second batch, from the ingest stream's metrics table."""
    store = ingest_topic(spark, table_path(data_dir, TOPIC_TABLE), "running_avg_score")
    return running_avg_from_store(store)


def running_avg_from_store(store: PostStore) -> DataFrame:
    """Cumulative average after each 2-second batch, from the stream's metrics table.

    The metrics table keeps per-batch totals across restarts, so the running
    figures survive them too.
    """
    return post_ops.running_avg_score(store.metrics().select("batch_id", "total", "count"))
