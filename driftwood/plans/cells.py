"""Queries over the exported keyed post table (``stored_cells``) and its merge with the feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from driftwood.operators import cells as cell_ops
from driftwood.operators import posts
from driftwood.plans import feed
from driftwood.session import ensure_checkpoint_dir, run_folder
from driftwood.sources.tables import read_table

CELL_TABLE = "stored_cells"


def stored_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported keyed post table."""
    return read_table(spark, data_dir, CELL_TABLE)


def cell_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts and the current average of the feed as keyed byte cells."""
    ensure_checkpoint_dir(spark)
    # Both halves read the few decoded columns as written, so the topic is decoded once.
    decoded = feed.decoded(spark, data_dir).select("seq", "batch_id", "status", "id", "author", "score").checkpoint()
    averages = posts.current_avg_score(posts.batch_score_totals(decoded))
    return cell_ops.export_cells(posts.latest_posts(decoded), averages)


def cell_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest author and score per post id from the stored byte cells."""
    return cell_ops.decode_post_cells(stored_cells(spark, data_dir))


def cell_anomalies(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Cells that do not fit the layout; they are also written to a rejects table.

    Returns the rejects table as written, so the answer and the quarantine agree.
    """
    flagged = cell_ops.cell_anomalies(stored_cells(spark, data_dir))
    target = rejects_dir or os.path.join(run_folder(spark, "cell_anomalies"), "rejects")
    flagged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def post_state_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The stored post state with the whole feed applied on top, written as the new posts table."""
    stored = cell_ops.decode_post_cells(stored_cells(spark, data_dir))
    merged = cell_ops.merge_post_state(stored, feed.current_posts(spark, data_dir))
    target = table_dir or os.path.join(run_folder(spark, "post_state_merge"), "posts")
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def metric_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The average the store shows after the feed: the feed's newest, else the stored one."""
    feed_avg = posts.current_avg_score(feed.totals(spark, data_dir))
    stored_avg = cell_ops.stored_avg_score(stored_cells(spark, data_dir))
    return cell_ops.merge_metric(feed_avg, stored_avg)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose stored score differs from the feed's current score, before a merge.

    Compares the newest stored ``post:score`` cell with the latest ok message of
    the same id; ids missing on either side are not drift and are left out.
    """
    stored = cell_ops.decode_post_cells(stored_cells(spark, data_dir))
    return cell_ops.score_drift(stored, feed.current_posts(spark, data_dir))


def post_purge_job(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the merged posts table without the posts that the feed reports deleted; return those."""
    target = table_dir or os.path.join(run_folder(spark, "post_purge"), "posts")
    stored = post_state_merge(spark, data_dir)
    kept, removed = cell_ops.purge_posts(stored, posts.deleted_posts(feed.messages(spark, data_dir)))
    kept.write.mode("errorifexists").parquet(target)
    return removed.select("id", "author", "score", "deleted_seq")
