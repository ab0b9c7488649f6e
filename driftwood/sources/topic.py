"""The message topic as a source and a sink.

A topic is either a Kafka topic (when bootstrap servers are given) or a folder of
Parquet files with the same columns. The folder form needs no broker: a producer
appends files, a consumer reads them as a file stream, and the stream's
checkpoint records which files each micro-batch took, so a restart resumes
exactly where it stopped.

Kafka messages carry ``key``/``value`` as bytes plus ``topic``, ``partition``,
``offset`` and ``timestamp``; :func:`kafka_messages` maps them onto the folder
columns (``seq`` = offset, ``ts`` = timestamp). The Kafka branch needs the
``spark-sql-kafka`` package on the cluster and a reachable broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from driftwood.session import is_file

MESSAGE_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("ts", TimestampType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
    ]
)
# Bytes of topic files in one micro-batch; a larger backlog takes several.
BYTES_PER_BATCH = 64 << 30


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream accepts, for a folder as well as a single file.

    A file stream reads folders (with partition discovery) or globs, not a bare
    file; for a file, a one-character class on its last character is a glob that
    matches exactly that name.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{") or not is_file(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    schema: StructType = MESSAGE_SCHEMA,
    files_per_batch: int | None = None,
    kafka_servers: str | None = None,
    kafka_topic: str | None = None,
    starting_offsets: str = "latest",
    max_offsets_per_batch: int | None = None,
) -> DataFrame:
    """Subscribe to the topic as a stream of (seq, ts, key, value, ...) rows.

    ``files_per_batch`` (folder topic) and ``max_offsets_per_batch`` (Kafka) cap a
    micro-batch, which keeps batches inside the trigger interval under a backlog. A
    folder topic without a cap on files takes up to ``BYTES_PER_BATCH`` of them.
    ``starting_offsets`` applies to a query's first start only; later starts resume
    from the checkpoint.
    """
    if kafka_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", kafka_topic)
            .option("startingOffsets", starting_offsets)
        )
        if max_offsets_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_batch)
        return kafka_messages(reader.load())
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return reader.parquet(stream_path(spark, path))


def kafka_messages(raw: DataFrame) -> DataFrame:
    """Kafka records as message rows: payload bytes decoded as UTF-8, offset as seq."""
    return raw.select(
        F.col("offset").alias("seq"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def publish(
    messages: DataFrame,
    path: str | None = None,
    kafka_servers: str | None = None,
    kafka_topic: str | None = None,
    mode: str = "append",
) -> None:
    """Write messages to the topic: a Kafka topic, or Parquet files in the topic folder."""
    if kafka_servers:
        (
            messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", kafka_topic)
            .save()
        )
        return
    messages.write.mode(mode).parquet(path)
