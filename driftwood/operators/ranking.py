"""What the posts table said at the time of each poll of the ranked list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Times of one id handled together when looking for its last message.
CHUNK_SECONDS = 3600


def scores_at(asked: DataFrame, messages: DataFrame) -> DataFrame:
    """For each distinct (id, ts) of ``asked``, the ``score`` stored at that time, or NULL.

    That is the score of the message with the greatest ``seq`` among those of the id whose
    ``ts`` is not later. An id's times are cut into hours, and each hour starts from the
    greatest of the hours before it, so an id that is in much of the topic is spread over
    many tasks.
    """
    none = F.lit(None).cast("struct<seq: bigint, score: int>")
    events = asked.select("id", "ts", none.alias("message"), F.lit(True).alias("asked")).unionByName(
        messages.select("id", "ts", F.struct("seq", "score").alias("message"), F.lit(False).alias("asked")))
    times = events.groupBy("id", "ts").agg(F.max("message").alias("message"), F.max("asked").alias("asked")) \
        .withColumn("chunk", F.floor(F.unix_seconds("ts") / CHUNK_SECONDS))
    until = Window.partitionBy("id", "chunk").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = times.withColumn("near", F.max("message").over(until)).where("asked")
    earlier = Window.partitionBy("id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = times.groupBy("id", "chunk").agg(F.max("message").alias("message")) \
        .select("id", "chunk", F.max("message").over(earlier).alias("far"))
    return near.join(before, ["id", "chunk"]).select("id", "ts", F.greatest("near", "far")["score"].alias("score"))


def rank_vs_score(positions: DataFrame, messages: DataFrame) -> DataFrame:
    """Each list position with the id's score at the poll's time and that score's rank in the poll.

    ``score_rank`` counts the positions of the same poll with a greater score; positions
    without a score have none and do not count.
    """
    scores = scores_at(positions.where("ts is not null").select("id", "ts").distinct(), messages)
    by_score = Window.partitionBy("producer", "poll").orderBy(F.desc_nulls_last("score"))
    return positions.join(scores, ["id", "ts"], "left").select(
        "producer", "poll", "rank", "id", "score",
        F.when(F.col("score").isNotNull(), F.rank().over(by_score) - 1).cast("int").alias("score_rank"))
