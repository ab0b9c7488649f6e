"""The feed producer as a stream: polls of the ranked list in, one message per page position out.

For every new poll (``producer``, ``poll``) the job takes that poll's page of
ranks, looks up each id's fetched document, flattens it to one line and
publishes it with a null key. Page positions with no document are recorded as
fetch errors instead. A poll publishes once however often and however late its copies
arrive: the job remembers every published poll as one bit, beside its checkpoint.

Each epoch's messages overwrite only that epoch's folder, so a replayed epoch
rewrites identical files rather than adding to them. Messages get a ``seq`` that
orders them by epoch, then poll time, then page position.

With Kafka servers given, messages go to a Kafka topic instead. Kafka keeps what a
failed epoch had already sent, so a replay can repeat messages there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from driftwood.functions.documents import strip_line_breaks
from driftwood.operators import lists
from driftwood.operators.barrier import evaluate_once
from driftwood.operators.sequence import with_positions
from driftwood.sources.topic import publish, stream_path
from driftwood.streaming.versions import VersionedTable

SNAPSHOT_SCHEMA = StructType(
    [
        StructField("poll", LongType()),
        StructField("producer", StringType()),
        StructField("ts", TimestampType()),
        StructField("body", StringType()),
    ]
)
# An epoch's messages are numbered below this; the next epoch's start from it.
EPOCH_SEQS = 1 << 40
NO_DOCUMENT = "no_document"


class PublishedPolls:
    """Which polls a publisher has had: for each producer, bitmaps of 32,768 poll counters."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.table = VersionedTable(spark, os.path.join(checkpoint, "published"))

    def fresh(self, polls: DataFrame, epoch: int) -> DataFrame:
        """The polls that no epoch before this one had, each once."""
        once = polls.dropDuplicates(["producer", "poll"])
        before = self.table.read(before=epoch)
        if before is None:
            return once
        place = F.bitmap_bit_position("poll")
        octet = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        had = octet.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) != 0
        known = before.select(F.col("producer").alias("_producer"), "bucket", "bits")
        found = once.join(known, (F.col("producer") == F.col("_producer")) & (F.bitmap_bucket_number("poll") == F.col("bucket")), "left")
        return found.where(~F.coalesce(had, F.lit(False))).select(*polls.columns)

    def add(self, polls: DataFrame, epoch: int) -> None:
        """Remember these polls, together with those of earlier epochs."""
        new = polls.groupBy("producer", F.bitmap_bucket_number("poll").alias("bucket")) \
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("poll")).alias("bits"))
        before = self.table.read(before=epoch)
        every = new if before is None else before.unionByName(new)
        self.table.write(every.groupBy("producer", "bucket").agg(F.bitmap_or_agg("bits").alias("bits")), epoch)


def page_places(polls: DataFrame, wrap: str = "head", page_size: int = lists.PAGE_SIZE) -> DataFrame:
    """Every page position of the given distinct polls.

    ``seq`` counts page positions from 0 in the order of the polls' times.
    """
    parsed = evaluate_once(polls.withColumn("ids", lists.parse_id_list(F.col("body"))).drop("body"))
    valid = parsed.where(F.col("ids").isNotNull()).withColumn("n", F.size("ids"))
    numbered = with_positions(valid, [F.col("ts"), F.col("producer"), F.col("poll")], "place")
    positions = lists.page_positions(numbered, wrap, page_size, keep=("place",))
    seq = (F.col("place") - 1) * page_size + F.col("page_offset")
    return positions.withColumn("seq", seq).drop("place", "page_offset")


def page_documents(polls: DataFrame, items: DataFrame, wrap: str = "head",
                   page_size: int = lists.PAGE_SIZE) -> DataFrame:
    """Every page position of the given distinct polls with its document (NULL when none)."""
    documents = items.where(F.col("body").isNotNull()).select("id", "body")
    return page_places(polls, wrap, page_size).join(documents, "id", "left")


def split_messages(joined: DataFrame, epoch: int = 0) -> tuple[DataFrame, DataFrame]:
    """(messages, fetch errors) from page positions with their documents."""
    messages = joined.where(F.col("body").isNotNull()).select(
        "producer", "poll", "rank", "id",
        (F.lit(epoch * EPOCH_SEQS) + F.col("seq")).alias("seq"),
        "ts",
        F.lit(None).cast("string").alias("key"),
        strip_line_breaks(F.col("body")).alias("value"),
    )
    errors = joined.where(F.col("body").isNull()).select(
        "producer", "poll", "rank", "id", F.lit(NO_DOCUMENT).alias("error")
    )
    return messages, errors


def publish_polls(polls: DataFrame, items: DataFrame, topic_dir: str | None, errors_dir: str, epoch: int,
                  wrap: str = "head", page_size: int = lists.PAGE_SIZE,
                  kafka_servers: str | None = None, kafka_topic: str | None = None) -> None:
    """Publish one micro-batch of polls: messages to the topic, missing documents to errors.

    The batch's page positions are computed once and cached for both writes.
    """
    joined = page_documents(polls, items, wrap, page_size).persist()
    try:
        messages, errors = split_messages(joined, int(epoch))
        folder = None if kafka_servers else os.path.join(topic_dir, f"epoch={int(epoch)}")
        publish(messages, folder, kafka_servers, kafka_topic, mode="overwrite")
        errors.write.mode("overwrite").parquet(os.path.join(errors_dir, f"epoch={int(epoch)}"))
    finally:
        joined.unpersist()


def start_feed_publisher(spark: SparkSession, snapshots_path: str, items: DataFrame,
                         topic_dir: str | None, errors_dir: str, checkpoint: str,
                         wrap: str = "head", page_size: int = lists.PAGE_SIZE,
                         files_per_batch: int | None = None, processing_time: str | None = None,
                         kafka_servers: str | None = None, kafka_topic: str | None = None):
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    polls = reader.parquet(stream_path(spark, snapshots_path))
    published = PublishedPolls(spark, checkpoint)

    def process(batch: DataFrame, epoch: int) -> None:
        fresh = published.fresh(batch, epoch)
        publish_polls(fresh, items, topic_dir, errors_dir, epoch, wrap, page_size, kafka_servers, kafka_topic)
        published.add(fresh.select("producer", "poll"), epoch)

    writer = polls.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def publish_feed(spark: SparkSession, snapshots_path: str, items: DataFrame, topic_dir: str,
                 errors_dir: str, checkpoint: str, wrap: str = "head",
                 page_size: int = lists.PAGE_SIZE) -> DataFrame:
    """Drain the snapshot stream into the topic folder; return the published messages."""
    start_feed_publisher(
        spark, snapshots_path, items, topic_dir, errors_dir, checkpoint, wrap, page_size
    ).awaitTermination()
    return spark.read.parquet(topic_dir)
