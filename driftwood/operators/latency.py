"""How long after a poll of the ranked list its documents reach the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Times of one id handled together when looking for its next message.
CHUNK_SECONDS = 3600


def first_messages_after(asked: DataFrame, messages: DataFrame) -> DataFrame:
    """For each distinct (id, ts) of ``asked``, ``answer``: (ts, seq) of the id's first message from then on.

    ``answer`` is NULL if none came. Messages with equal times count in the order of ``seq``.
    An id's times are cut into hours, and an hour without an answer takes the first message
    of a later one, so an id that is in much of the topic is spread over many tasks.
    """
    none = F.lit(None).cast("bigint")
    events = asked.select("id", "ts", none.alias("seq"), F.lit(True).alias("asked")).unionByName(
        messages.select("id", "ts", "seq", F.lit(False).alias("asked"))
    )
    times = events.groupBy("id", "ts").agg(F.min("seq").alias("seq"), F.max("asked").alias("asked")).select(
        "id", "ts", "asked",
        F.floor(F.unix_seconds("ts") / CHUNK_SECONDS).alias("chunk"),
        F.when(F.col("seq").isNotNull(), F.struct("ts", "seq")).alias("message"),
    )
    from_here = Window.partitionBy("id", "chunk").orderBy(F.desc("ts")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    in_chunk = times.withColumn("near", F.last("message", ignorenulls=True).over(from_here)).where("asked")
    firsts = times.groupBy("id", "chunk").agg(F.min("message").alias("message"))
    later = Window.partitionBy("id").orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    beyond = firsts.select("id", "chunk", F.last("message", ignorenulls=True).over(later).alias("far"))
    return in_chunk.join(beyond, ["id", "chunk"]).select("id", "ts", F.coalesce("near", "far").alias("answer"))


def poll_latency(positions: DataFrame, messages: DataFrame) -> DataFrame:
    """Per poll, the first message since then that carries a document of its page, and the delay.

    Both are NULL if no such message came.
    """
    answers = first_messages_after(positions.where(F.col("ts").isNotNull()).select("id", "ts").distinct(), messages)
    first = positions.join(answers, ["id", "ts"], "left").groupBy("producer", "poll").agg(
        F.first("ts").alias("ts"), F.min("answer").alias("answer")
    )
    waited = (F.unix_micros("answer.ts") - F.unix_micros("ts")) / 1e6
    return first.select("producer", "poll", "ts", F.col("answer.seq").alias("first_seq"), waited.alias("latency_s"))
