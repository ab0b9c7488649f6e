"""Working off a topic's backlog in micro-batches that span a fixed number of offsets.

A file stream cuts its micro-batches by files, whatever those hold. Here the backlog is
planned first: a log of offset ranges, one small file each, from the oldest message to the
newest. The stream reads that log one range at a time, and each micro-batch takes just the
messages of its range from the topic, whose files are skipped by their own range of
``seq``. The checkpoint keeps how far the log has been read, so a stopped job goes on with
the range it was at, and more ranges can be added when more messages have come.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from driftwood.session import path_exists
from driftwood.streaming.ingest import PostStore

SPAN = 1_000_000
RANGES_DDL = "batch LONG, first LONG, upto LONG, newest LONG"
DRAINED_DDL = "batch LONG, first_seq LONG, last_seq LONG, messages LONG, avg_score DOUBLE, lag LONG"


class BacklogDrain:
    """Drains the topic at ``topic_path`` into ``store``, with its log and metrics under ``root``."""

    def __init__(self, spark: SparkSession, store: PostStore, topic_path: str, root: str, span: int = SPAN):
        self.spark, self.store, self.topic_path, self.root, self.span = spark, store, topic_path, root, span
        self.ranges, self.drained = os.path.join(root, "ranges"), os.path.join(root, "drained")

    def plan(self) -> None:
        """Log the ranges of all messages that no logged range has yet; empty ones are left out."""
        offsets = self.spark.read.parquet(self.topic_path).select("seq")
        origin, after = None, None
        if path_exists(self.spark, self.ranges):
            logged = self.spark.read.schema(RANGES_DDL).parquet(self.ranges)
            origin, after = logged.agg(F.min(F.col("first") - F.col("batch") * self.span), F.max("upto")).first()
        new = offsets if after is None else offsets.where(F.col("seq") >= after)
        # Ranges start at the oldest message, which is not known before the topic is read. Spans counted
        # from 0 are: each overlaps two ranges at most, and its least and greatest seq tell which of them
        # have messages. So one pass over the topic is enough, and what it leaves is one row for each span.
        span = F.col("seq") - F.pmod("seq", F.lit(self.span))
        spans = new.groupBy(span.alias("span")).agg(F.min("seq").alias("oldest"), F.max("seq").alias("newest")).persist()
        try:
            oldest, newest = spans.agg(F.min("oldest"), F.max("newest")).first()
            if oldest is None:
                return
            start = oldest if origin is None else origin
            ends = spans.select(F.explode(F.array("oldest", "newest")).alias("seq"))
            batch = F.floor((F.col("seq") - start) / self.span)
            first = F.lit(start) + F.col("batch") * self.span
            ranges = ends.select(batch.alias("batch")).distinct().select("batch", first.alias("first"), (first + self.span).alias("upto"), F.lit(newest).alias("newest"))
            # One file for each range, in order: the stream takes one at a time, the oldest first.
            ranges.repartition(1).sortWithinPartitions("batch").write.mode("append").option("maxRecordsPerFile", 1).parquet(self.ranges)
        finally:
            spans.unpersist()

    def drain_batch(self, logged: DataFrame, epoch: int) -> None:
        """Take in the messages of one logged range; safe to repeat for the same epoch."""
        for found in logged.collect():  # one row
            messages = self.spark.read.parquet(self.topic_path).where((F.col("seq") >= found.first) & (F.col("seq") < found.upto))
            self.store.write_batch(messages, epoch, summarise=partial(self._write_metrics, found))

    def _write_metrics(self, found: Row, decoded: DataFrame) -> None:
        """Write the metrics row of the range ``found`` from its decoded messages."""
        score = F.when(F.col("status").isin("ok", "no_author"), F.col("score").cast("double"))
        row = decoded.agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count("*").alias("messages"), F.avg(score).alias("avg_score"))
        row.select(F.lit(found.batch).alias("batch"), "*", (F.lit(found.newest) - F.col("last_seq")).alias("lag")) \
            .write.mode("overwrite").parquet(os.path.join(self.drained, f"range={found.batch}"))

    def run(self, batch_hook=None) -> None:
        """Drain every logged range and wait for the end; ``batch_hook`` is called with each epoch after its writes."""
        self.store.create()

        def process(logged: DataFrame, epoch: int) -> None:
            self.drain_batch(logged, epoch)
            if batch_hook is not None:
                batch_hook(epoch)

        log = self.spark.readStream.schema(RANGES_DDL).option("maxFilesPerTrigger", 1).parquet(self.ranges)
        log.writeStream.foreachBatch(process).option("checkpointLocation", os.path.join(self.root, "checkpoint")) \
            .trigger(availableNow=True).start().awaitTermination()

    def metrics(self) -> DataFrame:
        """One row per range: its least and greatest ``seq``, messages, mean score and what was then left to do."""
        return self.spark.read.schema(DRAINED_DDL).option("recursiveFileLookup", "true").parquet(self.drained)
