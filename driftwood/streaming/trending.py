"""A live table of the posts that gained most score in each hour of the feed.

Each micro-batch is reduced to the first and last score of every post and hour in it, put
together with what is known of the hour still open, and compared with each post's last
score before. The top lists of the hours it touched are then replaced. Between
micro-batches, and across restarts, only the open hour's rows and one last score per post
are kept, so the state grows with the number of posts and not with the topic.

Both tables are written anew each time. With many millions of posts, let a micro-batch
span minutes rather than seconds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.functions.documents import POST_JSON_OPTIONS
from driftwood.functions.timeparts import utc_hour
from driftwood.operators.posts import decode_messages, storable
from driftwood.sources.topic import read_topic_stream
from driftwood.streaming.versions import VersionedTable

TOP = 10


def hourly_scores(messages: DataFrame) -> DataFrame:
    """Per hour and post the ``first`` (seq, score) and ``last`` (seq, score, author, title) of its ok messages.

    Messages without an id or a score of their own do not count.
    """
    own = F.from_json("value", "id bigint, score int", POST_JSON_OPTIONS)
    ok = storable(decode_messages(messages, keep=("value",))).where(own["id"].isNotNull() & own["score"].isNotNull())
    return _by_hour(ok.select(
        utc_hour(F.col("ts")).alias("hour"), "id", F.struct("seq", "score").alias("first"),
        F.struct("seq", "score", "author", "title").alias("last")))


def _by_hour(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour", "id").agg(F.min_by("first", "first.seq").alias("first"), F.max_by("last", "last.seq").alias("last"))


def hourly_gains(hours: DataFrame) -> DataFrame:
    """Add ``gain``: the last score less that of the post's hour before, or less its first score ever."""
    before = F.lag("last.score").over(Window.partitionBy("id").orderBy("hour"))
    return hours.withColumn("gain", F.col("last.score").cast("long") - F.coalesce(before, "first.score"))


class TrendingPosts:
    """The live table and its state under ``root``. A message of an hour that is over counts for the open one."""

    def __init__(self, spark: SparkSession, root: str, top: int = TOP):
        self.spark, self.root, self.top = spark, root, top
        self.state = VersionedTable(spark, os.path.join(root, "state"))
        self.lists = VersionedTable(spark, os.path.join(root, "lists"))

    def write_batch(self, batch: DataFrame, epoch: int) -> None:
        """Take in one micro-batch; safe to repeat for the same epoch."""
        new, before, shown = hourly_scores(batch), self.state.read(before=epoch), self.lists.read(before=epoch)
        if before is not None:
            open_hour = before.agg(F.max("hour")).first()[0]
            new = _by_hour(new.withColumn("hour", F.greatest("hour", F.lit(open_hour))).unionByName(before))
        rows = hourly_gains(new).persist()
        try:
            hours = rows if before is None else rows.where(F.col("hour") >= F.lit(open_hour))
            best = Window.partitionBy("hour").orderBy(F.desc("gain"), "id")
            ranked = hours.where("gain > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= self.top)
            post = F.struct("rank", "id", "gain", "last.score", "last.author", "last.title")
            tops = ranked.groupBy("hour").agg(F.collect_list(post).alias("posts"))
            # An hour without gains has a row too: it may have had some before.
            lists = hours.select("hour").distinct().join(tops, "hour", "left")
            if shown is not None:
                lists = lists.unionByName(shown.where(F.col("hour") < F.lit(open_hour)))
            # Rebalanced, not coalesced: one file while the lists are small, yet made by many tasks.
            self.lists.write(lists.hint("rebalance"), epoch)
            newest = rows.agg(F.max("hour")).first()[0]
            closed = rows.where(F.col("hour") < F.lit(newest)).groupBy("id") \
                .agg(F.max_by(F.struct("hour", "first", "last"), "hour").alias("row")).select("id", "row.*")
            kept = rows.where(F.col("hour") == F.lit(newest)).select("id", "hour", "first", "last").unionByName(closed)
            self.state.write(kept, epoch)
        finally:
            rows.unpersist()

    def run(self, topic_path: str, files_per_batch: int | None = None, processing_time: str | None = None):
        """Start updating the table; returns the StreamingQuery. Without ``processing_time`` it stops at the topic's end."""
        stream = read_topic_stream(self.spark, topic_path, files_per_batch=files_per_batch)
        writer = stream.writeStream.foreachBatch(self.write_batch).option("checkpointLocation", os.path.join(self.root, "checkpoint"))
        writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
        return writer.start()

    def table(self) -> DataFrame:
        """``hour``, ``rank``, ``id``, ``gain``, ``score``, ``author`` and ``title`` of the top posts so far."""
        lists = self.lists.read()
        if lists is None:
            return self.spark.createDataFrame([], "hour timestamp, rank int, id long, gain long, score int, author string, title string")
        return lists.select("hour", F.inline("posts"))
