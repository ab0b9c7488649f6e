"""Event-time windowed counts of the topic: messages per UTC hour and decode status.

The stream aggregates tumbling one-hour windows on ``ts`` under a watermark and
emits each window once (append mode), when the watermark passes its end. State
for a window is dropped once it is emitted, so state size is bounded by the
windows still open, not by the history.

A bounded replay ends with the last windows still open, since no later message
arrives to move the watermark past them. :func:`hourly_status_counts` closes
those from the input itself once the stream has drained: the windows that start
where the last emitted one ended, or later. What was emitted tells where that is, so
another run on the same checkpoint gives the same windows.

A backlog may take several micro-batches, and its files need not have been finished in the
order of ``ts``. The watermark of a bounded replay therefore stays behind by as much as any
file is behind those before it, so no message comes too late however batches are cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.operators.posts import decode_messages
from driftwood.sources.topic import read_topic_stream

WINDOW = "1 hour"
WINDOWS_DDL = "window_start TIMESTAMP, window_end TIMESTAMP, status STRING, messages BIGINT"


def _windowed_counts(decoded: DataFrame) -> DataFrame:
    counts = decoded.groupBy(F.window("ts", WINDOW).alias("w"), "status").agg(
        F.count(F.lit(1)).alias("messages")
    )
    return counts.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "status",
        "messages",
    )


def start_hourly_status_counts(spark: SparkSession, topic_path: str, out_dir: str, checkpoint: str,
                               watermark_delay: str = "10 minutes",
                               files_per_batch: int | None = None):
    stream = read_topic_stream(spark, topic_path, files_per_batch=files_per_batch)
    decoded = decode_messages(stream).withWatermark("ts", watermark_delay)
    return (
        _windowed_counts(decoded)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def seconds_behind(messages: DataFrame) -> int:
    """The most seconds, rounded up, by which a message is older than one in a file that a stream takes before its own.

    A stream takes files by the time they were last changed, and those of one time in any order.
    """
    changed = F.unix_millis("_metadata.file_modification_time").alias("changed")
    files = messages.select("ts", "_metadata.file_path", changed).groupBy("file_path", "changed") \
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    before = Window.orderBy("changed").rangeBetween(Window.unboundedPreceding, -1)  # one row a file
    same = Window.partitionBy("changed")
    last = F.greatest(F.max("last").over(before), F.when(F.count("*").over(same) > 1, F.max("last").over(same)))
    most = files.select((F.unix_micros(last) - F.unix_micros("first")).alias("behind")).agg(F.max("behind")).first()[0]
    return -(-max(most or 0, 0) // 1_000_000)


def hourly_status_counts(spark: SparkSession, topic_path: str, out_dir: str, checkpoint: str,
                         watermark_delay: str = "10 minutes",
                         files_per_batch: int | None = None) -> DataFrame:
    """Drain the topic through the windowed stream; return emitted plus still-open windows."""
    delay = f"{watermark_delay} {seconds_behind(spark.read.parquet(topic_path))} seconds"
    query = start_hourly_status_counts(spark, topic_path, out_dir, checkpoint, delay, files_per_batch)
    query.awaitTermination()
    emitted = spark.read.schema(WINDOWS_DDL).parquet(out_dir)
    closed = emitted.agg(F.max(F.unix_micros("window_end"))).first()[0]
    messages = spark.read.parquet(topic_path)
    if closed is not None:
        messages = messages.where(F.col("ts") >= F.timestamp_micros(F.lit(closed)))
    return emitted.unionByName(_windowed_counts(decode_messages(messages)))
