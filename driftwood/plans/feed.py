"""Batch queries over the message topic table (``feed_messages``).

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame. The topic is decoded once per query by
:func:`driftwood.operators.posts.decode_messages`; Catalyst prunes the scan to
the columns each query needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.timeparts import utc_day
from driftwood.operators import posts
from driftwood.session import run_folder
from driftwood.sources.tables import read_table

TOPIC_TABLE = "feed_messages"
# Relative standard deviation of the distinct-author sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy of the score quantile sketch: rank error at most 1/accuracy of N.
QUANTILE_ACCURACY = 10_000
# A post is "heavy" on a day when it carries at least this share of the day's messages.
HEAVY_SHARE = 0.01


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message topic table."""
    return read_table(spark, data_dir, TOPIC_TABLE)


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded, with status, batch id and the nine post fields."""
    return posts.decode_messages(messages(spark, data_dir))


def current_posts(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Current post state: the latest ok message per id, with optional extra fields."""
    return posts.latest_posts(decoded(spark, data_dir), extra)


def totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score total and message count per 2-second micro-batch."""
    return posts.batch_score_totals(decoded(spark, data_dir))


def decode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded into the nine post fields with its status and batch."""
    return decoded(spark, data_dir).select(
        "seq", "batch_id", "status", "id", "author", "descendants", "kids", "score",
        "time", "title", "type", "url",
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per decode status over the whole topic."""
    return posts.status_counts(decoded(spark, data_dir))


def batch_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per decode status in each micro-batch."""
    return posts.batch_status_counts(decoded(spark, data_dir))


def post_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current author and score of every post, with the winning message's seq."""
    return current_posts(spark, data_dir)


def post_rejects(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Malformed and author-less messages, written to their own rejects table and read back."""
    rejects = posts.post_rejects(posts.decode_messages(messages(spark, data_dir), keep=("value",)))
    target = rejects_dir or os.path.join(run_folder(spark, "post_rejects"), "rejects")
    rejects.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def batch_score_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sum (double) and count of ok and author-less messages per micro-batch."""
    return totals(spark, data_dir)


def batch_avg_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score of each micro-batch on its own."""
    return posts.batch_avg_score(totals(spark, data_dir))


def current_avg_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean score of the newest non-empty micro-batch, as the store would show it."""
    return posts.current_avg_score(totals(spark, data_dir))


def running_avg_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative message count and mean score after each micro-batch."""
    return posts.running_avg_score(totals(spark, data_dir))


def batch_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch: messages, distinct post ids and the largest repeat of one id."""
    return posts.batch_distinct_posts(decoded(spark, data_dir))


def hourly_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of arrival: messages, clean messages and distinct posts touched."""
    return posts.hourly_message_counts(decoded(spark, data_dir))


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: messages, distinct posts and first and last arrival."""
    return posts.author_activity(decoded(spark, data_dir))


def hot_post_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most re-published post of each UTC day, with its share of the day."""
    return posts.hot_post_per_day(decoded(spark, data_dir))


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: score updates received, first and last score, lowest and highest."""
    return posts.score_history(decoded(spark, data_dir))


def score_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score change each message carries against the same post's previous message."""
    return posts.score_deltas(decoded(spark, data_dir))


def top_posts_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten posts with the highest current score."""
    return posts.top_posts_by_score(current_posts(spark, data_dir))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten authors with the most current posts, with their summed score."""
    return posts.top_authors(current_posts(spark, data_dir))


def post_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts per item type."""
    return posts.post_type_counts(current_posts(spark, data_dir, ("type",)))


def posts_created_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts per UTC day of their creation time."""
    return posts.posts_created_per_day(current_posts(spark, data_dir, ("time",)))


def url_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts per linked web host."""
    return posts.url_host_counts(current_posts(spark, data_dir, ("url",)))


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload texts published more than once, with copies and first/last seq."""
    return posts.duplicate_payloads(messages(spark, data_dir))


def approx_distinct_authors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct authors of ok messages per UTC day, estimated with HyperLogLog++."""
    ok = posts.storable(decoded(spark, data_dir))
    return ok.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("author", rsd=DISTINCT_RSD).cast("double").alias("authors")
    )


def approx_score_quantiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, p90 and p99 of ok/no_author message scores per UTC day, from a quantile sketch."""
    rows = posts.scored(decoded(spark, data_dir))
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    daily = rows.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), q.alias("_q")
    )
    return daily.select(
        "day", "messages",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_heavy_ids_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids carrying at least 1% of a UTC day's ok/no_author messages.

    Counting (day, id) pairs is one partially-aggregated group-by, as cheap as a
    sketch here, so the shares are exact; a day's total comes from the same pass.
    """
    rows = posts.scored(decoded(spark, data_dir)).withColumn("day", utc_day(F.col("ts")))
    per_id = rows.groupBy("day", "id").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_id.groupBy("day").agg(F.sum("n").alias("day_total"))
    shares = per_id.join(per_day, "day").select(
        "day", "id", (F.col("n") / F.col("day_total")).alias("share")
    )
    return shares.where(F.col("share") >= HEAVY_SHARE)


def reject_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many messages each UTC day were rejected as malformed or without an author."""
    return posts.reject_summary_daily(decoded(spark, data_dir))


def reject_fields_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed messages per UTC day and the field that made them so."""
    return posts.reject_fields_daily(posts.decode_messages(messages(spark, data_dir), keep=("value",)))


def topic_widen_job(spark: SparkSession, data_dir: str, topic_dir: str | None = None, partitions: int = 8) -> DataFrame:
    """Write the topic anew with several partitions keyed by post id; return it as written."""
    target = topic_dir or os.path.join(run_folder(spark, "topic_widen"), "topic")
    widened = posts.widened_topic(messages(spark, data_dir), partitions)
    widened.write.mode("errorifexists").partitionBy("partition").parquet(target)
    return spark.read.parquet(target).select("partition", "offset", "key", "seq", "ts", "value")
