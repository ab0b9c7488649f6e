"""The whole feed producer as one stream: polls in, documents fetched over their URLs, messages out.

For each new poll the job takes its page of the ranked list, builds the item URLs and
fetches each distinct URL of the micro-batch once. What came back is written down before
anything is published, so a micro-batch that is run again after a failure publishes the
same documents and asks the endpoint for nothing. A failed fetch becomes an error row and
holds up neither its page nor the job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.documents import strip_line_breaks
from driftwood.operators import lists
from driftwood.session import path_exists
from driftwood.sources.fetch import DEFAULT_TIMEOUT, fetch_each_once
from driftwood.sources.topic import publish, stream_path
from driftwood.streaming.publish import EPOCH_SEQS, SNAPSHOT_SCHEMA, PublishedPolls, page_places

PUBLISHED = "published"
FAILED = "failed"


class LiveFeed:
    """A producer that keeps fetched documents, messages and errors in folders under ``root``.

    Messages go to a Kafka topic instead if ``kafka_servers`` is given. Kafka keeps what a
    failed micro-batch had already sent, so its repetition can send messages twice there.
    """

    def __init__(self, spark: SparkSession, root: str, base_url: str, page_size: int = lists.PAGE_SIZE, wrap: str = "head",
                 timeout: float = DEFAULT_TIMEOUT, kafka_servers: str | None = None, kafka_topic: str | None = None):
        self.spark, self.root, self.base_url = spark, root, base_url
        self.page_size, self.wrap, self.timeout = page_size, wrap, timeout
        self.kafka_servers, self.kafka_topic = kafka_servers, kafka_topic
        self.checkpoint = os.path.join(root, "checkpoint")
        self.polls = PublishedPolls(spark, self.checkpoint)

    def _folder(self, kind: str, epoch: int) -> str:
        return os.path.join(self.root, kind, f"epoch={epoch}")

    def _write_pages(self, polls: DataFrame, epoch: int) -> DataFrame:
        """Fetch the pages of the given polls and write them down, unless that is done already."""
        documents, pages = self._folder("documents", epoch), self._folder("pages", epoch)
        if not path_exists(self.spark, os.path.join(pages, "_SUCCESS")):
            places = page_places(polls, self.wrap, self.page_size).withColumn("url", lists.item_url(self.base_url)).persist()
            try:
                tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
                fetch_each_once(places, tasks, self.timeout).write.mode("overwrite").parquet(documents)
                found = places.join(self.spark.read.parquet(documents), "url", "left")
                found.write.mode("overwrite").parquet(pages)
            finally:
                places.unpersist()
        return self.spark.read.parquet(pages)

    def publish_batch(self, batch: DataFrame, epoch: int) -> None:
        """Publish the pages of a micro-batch's new polls; safe to repeat for the same epoch."""
        fresh = self.polls.fresh(batch, epoch)
        pages = self._write_pages(fresh, epoch)
        messages = pages.where("body is not null").select(
            "producer", "poll", "rank", "id", (F.lit(epoch * EPOCH_SEQS) + F.col("seq")).alias("seq"), "ts",
            F.lit(None).cast("string").alias("key"), strip_line_breaks(F.col("body")).alias("value"))
        publish(messages, self._folder("topic", epoch), self.kafka_servers, self.kafka_topic, mode="overwrite")
        self.polls.add(fresh.select("producer", "poll"), epoch)

    def run(self, snapshots_path: str, files_per_batch: int | None = None, processing_time: str | None = None):
        """Start publishing; returns the StreamingQuery. Without ``processing_time`` it stops when the polls are worked off."""
        reader = self.spark.readStream.schema(SNAPSHOT_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        polls = reader.parquet(stream_path(self.spark, snapshots_path))
        writer = polls.writeStream.foreachBatch(self.publish_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
        return writer.start()

    def outcomes(self) -> DataFrame:
        """Every page position so far: ``published`` with the message's value, or ``failed`` with the error."""
        pages = self.spark.read.parquet(os.path.join(self.root, "pages"))
        came = F.col("body").isNotNull()
        return pages.select("producer", "poll", "rank", "id", F.when(came, PUBLISHED).otherwise(FAILED).alias("status"),
                            strip_line_breaks(F.col("body")).alias("value"), "error")
