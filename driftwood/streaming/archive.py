"""Archive the topic into a day-partitioned folder, each message once.

Every micro-batch replaces only its own part of each day, so one that is run again after a
failure changes nothing. A message delivered again, in a new file or after a fresh start of
the stream, has the ``seq`` it had before; those that the archive holds are left out. Files
know their range of ``seq``, so new messages are looked up without reading old ones.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.timeparts import utc_day
from driftwood.session import path_exists
from driftwood.sources.topic import read_topic_stream

ARCHIVE_DDL = "seq BIGINT, ts TIMESTAMP, key STRING, value STRING, day DATE, run STRING, epoch BIGINT"


def archive_batch(batch: DataFrame, epoch: int, archive_dir: str, run: str) -> None:
    """Add one micro-batch of the stream named ``run``; safe to repeat for the same epoch."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates(["seq"]).persist()
    try:
        low, high = rows.agg(F.min("seq"), F.max("seq")).first()
        if low is None:
            return
        new = rows
        if path_exists(spark, archive_dir):
            own = (F.col("run") == run) & (F.col("epoch") == epoch)
            held = spark.read.schema(ARCHIVE_DDL).parquet(archive_dir).where(F.col("seq").between(low, high) & ~own)
            new = rows.join(held.select("seq"), "seq", "left_anti")
        placed = new.select("seq", "ts", "key", "value", utc_day(F.col("ts")).alias("day"), F.lit(run).alias("run"), F.lit(epoch).alias("epoch"))
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "run", "epoch").parquet(archive_dir)
    finally:
        rows.unpersist()


def start_archive(spark: SparkSession, topic_path: str, archive_dir: str, checkpoint: str,
                  files_per_batch: int | None = None, processing_time: str | None = None):
    stream = read_topic_stream(spark, topic_path, files_per_batch=files_per_batch)
    # Another checkpoint counts its epochs from 0 again, so it writes under another name.
    run = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    writer = stream.writeStream.foreachBatch(lambda batch, epoch: archive_batch(batch, epoch, archive_dir, run)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The archived messages: one row per message with its day partition."""
    return spark.read.schema(ARCHIVE_DDL).parquet(archive_dir).select("seq", "ts", "day", "key", "value")


def archive_topic(spark: SparkSession, topic_path: str, archive_dir: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    start_archive(spark, topic_path, archive_dir, checkpoint, files_per_batch).awaitTermination()
    return read_archive(spark, archive_dir)
