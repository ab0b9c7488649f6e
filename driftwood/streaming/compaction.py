"""The posts table of an endless stream, folded into one new version for each day.

Every micro-batch leaves its latest posts per day in one of a few slots, and every few
micro-batches the slots are folded into one table of posts that wait for their day to end.
When a message of a later day comes, or the input ends, the posts of the ended day go on
top of the last version of the posts table, and the result is the next version. Readers
switch to it in one step. Nothing is kept per micro-batch, so the number of files does not
grow with them; the log has one row per day.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.timeparts import utc_day
from driftwood.operators.posts import decode_messages, storable
from driftwood.session import path_exists
from driftwood.sources.topic import read_topic_stream
from driftwood.streaming.versions import VersionedTable

# Micro-batches whose posts are kept apart before they are folded together.
FOLD_EVERY = 8
_EPOCH_DAY = dt.date(1970, 1, 1)


def _newest(rows: DataFrame, *keys: str) -> DataFrame:
    """The author and score of the greatest seq for each value of ``keys``."""
    best = rows.groupBy(*keys).agg(F.max_by(F.struct("author", "score", "seq"), "seq").alias("w"))
    return best.select(*keys, "w.*")


class DailyPosts:
    """Stored posts with one version per UTC day, under ``root``.

    A message of a day that has already been folded counts for the next version.
    """

    def __init__(self, spark: SparkSession, root: str, fold_every: int = FOLD_EVERY):
        self.spark, self.root, self.fold_every = spark, root, fold_every
        self.posts_table = VersionedTable(spark, os.path.join(root, "posts"))
        self.waiting = VersionedTable(spark, os.path.join(root, "waiting"))
        # Twice as many slots as are folded at a time: one that is still needed is never overwritten.
        self.recent = VersionedTable(spark, os.path.join(root, "recent"), slots=2 * fold_every)

    def _log_path(self, day: dt.date) -> str:
        return os.path.join(self.root, "log", f"day={day}")

    def _last_day(self) -> dt.date | None:
        version = self.posts_table.newest()
        return None if version is None else _EPOCH_DAY + dt.timedelta(days=version)

    def _open_posts(self, upto: int) -> DataFrame | None:
        """Latest posts per day of micro-batches up to ``upto`` whose day has not been folded."""
        base = self.waiting.newest(before=upto + 1)
        tables = [] if base is None else [self.waiting.read(before=base + 1)]
        tables += [self.recent.read(before=v + 1) for v in sorted(self.recent.versions()) if v <= upto and (base is None or v > base)]
        if not tables:
            return None
        rows = tables[0]
        for table in tables[1:]:
            rows = rows.unionByName(table)
        last = self._last_day()
        return _newest(rows if last is None else rows.where(F.col("day") > F.lit(last)), "day", "id")

    def write_batch(self, batch: DataFrame, epoch: int) -> None:
        """Take in one micro-batch and fold the days that it ends; safe to repeat for the same epoch."""
        if epoch not in self.recent.versions():  # else the days it ended may be folded already
            day, last = utc_day(F.col("ts")), self._last_day()
            if last is not None:
                day = F.greatest(day, F.lit(last + dt.timedelta(days=1)))
            self.recent.write(_newest(storable(decode_messages(batch)).withColumn("day", day), "day", "id"), epoch)
        self._fold_days(epoch, keep_last=True)
        if (epoch + 1) % self.fold_every == 0:
            rows = self._open_posts(epoch)
            if rows is not None:
                self.waiting.write(rows, epoch)

    def close(self) -> None:
        """Fold the last day too, once no more messages will come."""
        self._fold_days(self.recent.newest(), keep_last=False)

    def _fold_days(self, epoch: int | None, keep_last: bool) -> None:
        rows = None if epoch is None else self._open_posts(epoch)
        if rows is None:
            return
        rows = rows.persist()
        try:
            days = sorted(r.day for r in rows.select("day").distinct().collect())
            for day in days[:-1] if keep_last else days:
                self._fold(rows.where(F.col("day") == F.lit(day)).drop("day"), day)
        finally:
            rows.unpersist()

    def _fold(self, posts: DataFrame, day: dt.date) -> None:
        """Put a day's posts on top of the last version and log what changed, the log first."""
        number = (day - _EPOCH_DAY).days
        before = self.posts_table.read(before=number)
        if before is None:
            before = posts.limit(0)
        old = before.select("id", F.struct("author", "score", "seq").alias("old"))
        both = old.join(posts.select("id", F.struct("author", "score", "seq").alias("new")), "id", "full_outer")
        newer = F.when(F.col("old").isNull() | (F.col("new.seq") > F.col("old.seq")), F.col("new")).otherwise(F.col("old"))
        merged = both.select("id", "old", newer.alias("now"))
        differs = (F.col("old.author") != F.col("now.author")) | (F.col("old.score") != F.col("now.score"))
        counts = merged.agg(
            F.count("*").alias("posts"), F.count_if(F.col("old").isNull()).alias("added"), F.count_if(differs).alias("changed"),
            F.coalesce(F.sum(F.col("now.score").cast("long")), F.lit(0)).alias("total_score"))
        counts.select(F.lit(day).alias("day"), "*").coalesce(1).write.mode("overwrite").parquet(self._log_path(day))
        self.posts_table.write(merged.select("id", "now.*"), number)

    def posts(self) -> DataFrame | None:
        """``id``, ``author``, ``score`` and ``seq`` of the last version; None before the first."""
        return self.posts_table.read()

    def log(self) -> DataFrame:
        """One row per version: its ``day``, ``posts``, those ``added`` and ``changed``, and their ``total_score``."""
        schema = "day date, posts long, added long, changed long, total_score long"
        folder, last = os.path.join(self.root, "log"), self._last_day()
        if last is None or not path_exists(self.spark, folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder).where(F.col("day") <= F.lit(last))


def run_daily_posts(spark: SparkSession, store: DailyPosts, topic_path: str, checkpoint: str,
                    files_per_batch: int | None = None, close: bool = True) -> None:
    """Drain the topic into ``store``; with ``close``, its last day is over when the input ends."""
    stream = read_topic_stream(spark, topic_path, files_per_batch=files_per_batch)
    writer = stream.writeStream.foreachBatch(store.write_batch).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
    if close:
        store.close()
