"""The post ingest stream: decode the topic, upsert posts, store batch averages, quarantine rejects.

Each micro-batch is decoded once, cached with only what the tables hold, and written to
three tables (four with change tracking), every one partitioned by the stream's epoch
(its micro-batch number):

``posts``    latest ok message per post id within the epoch (id, author, score, seq)
``metrics``  score total and count per 2-second batch id seen in the epoch
``rejects``  malformed and no_author messages (seq, ts, status, value)
``changes``  ok messages that change a post's author or score (optional)
``snapshots/epoch=n`` the resolved posts table every ``snapshot_every`` epochs (optional)

A write replaces exactly its own epoch partition (``INSERT OVERWRITE ...
PARTITION (epoch = n)``), and the stream checkpoint pins which input each epoch
holds, so re-running an epoch after a failure rewrites the same rows: nothing is
lost or applied twice. Current state is resolved on read: the greatest seq per
id, starting from the newest snapshot and applying the deltas after it, and per
batch id the sums over epochs (a 2-second batch can straddle two epochs).
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import posts as post_ops
from driftwood.operators.sequence import previous_in_key
from driftwood.session import create_database, list_children, path_exists
from driftwood.sources.topic import read_topic_stream

POSTS_DDL = "id BIGINT, author STRING, score INT, seq BIGINT, epoch BIGINT"
METRICS_DDL = "batch_id BIGINT, total DOUBLE, count BIGINT, epoch BIGINT"
REJECTS_DDL = "seq BIGINT, ts TIMESTAMP, status STRING, value STRING, epoch BIGINT"
CHANGES_DDL = (
    "seq BIGINT, id BIGINT, author STRING, score INT, prev_author STRING, prev_score INT, "
    "epoch BIGINT"
)


def _run_together(*steps) -> None:
    """Run Spark actions from parallel threads (each a separate job) and re-raise the first error."""
    errors: list[BaseException] = []

    def guarded(step):
        def run():
            try:
                step()
            except BaseException as exc:  # collected and re-raised in the calling thread
                errors.append(exc)
        return run

    threads = [InheritableThread(target=guarded(step)) for step in steps]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    if errors:
        raise errors[0]


def decoded_for_store(batch: DataFrame) -> DataFrame:
    """The decoded columns that the store's tables are made from, with the payload text of rejects only.

    These rows are cached and read once for every table; payloads are most of a topic's bytes.
    """
    decoded = post_ops.decode_messages(batch, keep=("value",))
    return decoded.select(
        "seq", "ts", "batch_id", "status", "id", "author", "score",
        F.when(post_ops.is_reject(), F.col("value")).alias("value"),
    )


@dataclass
class PostStore:
    """The stream job's output tables, created in ``database`` with files under ``root``."""

    spark: SparkSession
    root: str
    database: str
    prefix: str = "feed"
    track_changes: bool = False
    snapshot_every: int = 0

    def table(self, kind: str) -> str:
        return f"`{self.database}`.`{self.prefix}_{kind}`"

    def _kinds(self):
        kinds = [("posts", POSTS_DDL), ("metrics", METRICS_DDL), ("rejects", REJECTS_DDL)]
        if self.track_changes:
            kinds.append(("changes", CHANGES_DDL))
        return kinds

    def create(self) -> None:
        """Create the database and tables if absent and register partitions already on disk."""
        create_database(self.spark, self.database)
        for kind, ddl in self._kinds():
            location = os.path.join(self.root, kind)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.table(kind)} ({ddl}) USING parquet "
                f"PARTITIONED BY (epoch) LOCATION '{location}'"
            )
            if path_exists(self.spark, location):
                # A restart in a new session: register the epochs already written.
                self.spark.sql(f"ALTER TABLE {self.table(kind)} RECOVER PARTITIONS")

    def _overwrite(self, df: DataFrame, kind: str, epoch: int) -> None:
        view = f"_driftwood_{self.prefix}_{kind}_{epoch}"
        df.createOrReplaceTempView(view)
        cols = ", ".join(f"`{c}`" for c in df.columns)
        df.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {self.table(kind)} PARTITION (epoch = {int(epoch)}) "
            f"SELECT {cols} FROM {view}"
        )
        df.sparkSession.catalog.dropTempView(view)

    def write_batch(self, batch: DataFrame, epoch: int, summarise: Callable[[DataFrame], None] | None = None) -> None:
        """Apply one micro-batch to every table; safe to repeat for the same epoch.

        ``summarise`` is called with the decoded messages once the tables are written. They are
        still cached then, so figures about a micro-batch need no second decoding.
        """
        decoded = decoded_for_store(batch).persist()
        try:
            # Jobs that start together on an empty cache each decode the batch for themselves. The
            # rejects, which need no shuffle, are written first, and that fills the cache for the rest.
            self._overwrite(post_ops.post_rejects(decoded), "rejects", epoch)
            # Change tracking reads earlier epochs' posts, so it runs before this
            # epoch's delta is written (a replay then sees the same history).
            if self.track_changes:
                self._overwrite(self._changes(decoded, epoch), "changes", epoch)
            # These outputs are independent jobs over the cached batch; running them
            # side by side keeps a small batch well inside its trigger interval.
            _run_together(
                lambda: self._overwrite(post_ops.latest_posts(decoded), "posts", epoch),
                lambda: self._overwrite(post_ops.batch_score_totals(decoded), "metrics", epoch),
            )
            if self.snapshot_every and (epoch + 1) % self.snapshot_every == 0:
                snapshot = self._resolved(epoch, below=epoch)
                snapshot.write.mode("overwrite").parquet(self._snapshot_path(epoch))
            if summarise is not None:
                summarise(decoded)
        finally:
            decoded.unpersist()

    def _changes(self, decoded: DataFrame, epoch: int) -> DataFrame:
        """ok messages of this epoch that change their post, against all earlier epochs."""
        rows = post_ops.storable(decoded).select("seq", "id", "author", "score")
        touched = rows.select("id").distinct()
        earlier = (
            self._resolved(epoch - 1, ids=touched)
            .select("id", F.struct("author", "score").alias("_before"))
        )
        with_prev = previous_in_key(rows, ["id"], "seq", ["author", "score"], post_ops.SEQ_CHUNK)
        first_in_epoch = F.col("prev_author").isNull()
        filled = with_prev.join(earlier, "id", "left").select(
            "seq", "id", "author", "score",
            F.when(first_in_epoch, F.col("_before.author")).otherwise(F.col("prev_author")).alias("prev_author"),
            F.when(first_in_epoch, F.col("_before.score")).otherwise(F.col("prev_score")).alias("prev_score"),
        )
        changed = (
            F.col("prev_author").isNull()
            | (F.col("author") != F.col("prev_author"))
            | (F.col("score") != F.col("prev_score"))
        )
        return filled.where(changed)

    # Current views, resolved over all epochs.

    def _snapshot_path(self, epoch: int) -> str:
        return os.path.join(self.root, "snapshots", f"epoch={int(epoch)}")

    def _snapshot_epochs(self) -> list[int]:
        """Epochs with a complete snapshot (its writer committed a _SUCCESS marker)."""
        if not self.snapshot_every:
            return []
        found = []
        for name, is_dir in list_children(self.spark, os.path.join(self.root, "snapshots")):
            if is_dir and name.startswith("epoch="):
                epoch = int(name.split("=", 1)[1])
                if path_exists(self.spark, os.path.join(self._snapshot_path(epoch), "_SUCCESS")):
                    found.append(epoch)
        return sorted(found)

    def _resolved(self, upto: int | None = None, below: int | None = None,
                  ids: DataFrame | None = None) -> DataFrame:
        """Latest (id, author, score, seq) over epochs up to ``upto`` (all when None).

        Starts from the newest snapshot at or before ``upto`` (strictly before
        ``below`` when given) and applies only the deltas written after it, so a
        read costs one snapshot plus at most ``snapshot_every`` epochs of deltas.
        ``ids`` restricts the answer to those post ids.
        """
        limit = upto if upto is not None else float("inf")
        bound = limit if below is None else min(limit, below - 1)
        bases = [e for e in self._snapshot_epochs() if e <= bound]
        deltas = self.spark.table(self.table("posts"))
        if upto is not None:
            deltas = deltas.where(F.col("epoch") <= F.lit(upto))
        if bases:
            base = bases[-1]
            snapshot = self.spark.read.parquet(self._snapshot_path(base))
            later = deltas.where(F.col("epoch") > F.lit(base)).drop("epoch")
            deltas = snapshot.select("id", "author", "score", "seq").unionByName(later)
        if ids is not None:
            deltas = deltas.join(ids, "id", "left_semi")
        best = deltas.groupBy("id").agg(
            F.max_by(F.struct("author", "score", "seq"), "seq").alias("_w")
        )
        return best.select("id", "_w.author", "_w.score", "_w.seq")

    def posts(self) -> DataFrame:
        return self._resolved().select("id", "author", "score")

    def metrics(self) -> DataFrame:
        parts = self.spark.table(self.table("metrics"))
        sums = parts.groupBy("batch_id").agg(
            F.sum("total").alias("total"), F.sum("count").cast("bigint").alias("count")
        )
        return sums.withColumn("avg_score", F.col("total") / F.col("count"))

    def rejects(self) -> DataFrame:
        return self.spark.table(self.table("rejects")).drop("epoch")

    def changes(self) -> DataFrame:
        return self.spark.table(self.table("changes")).drop("epoch")


def start_post_ingest(
    spark: SparkSession,
    store: PostStore,
    topic_path: str | None,
    checkpoint: str,
    files_per_batch: int | None = None,
    kafka_servers: str | None = None,
    kafka_topic: str | None = None,
    processing_time: str | None = None,
    batch_hook=None,
    starting_offsets: str = "earliest",
    max_offsets_per_batch: int | None = None,
):
    """Start the ingest stream; returns the StreamingQuery.

    With ``processing_time`` (e.g. ``"2 seconds"``) it runs until stopped; without,
    it drains what is available and stops (``availableNow``). ``batch_hook`` is
    called as ``hook(epoch)`` after each epoch's writes, for monitoring. A Kafka topic is
    read from ``starting_offsets`` at the first start, ``max_offsets_per_batch`` at a time.
    """
    store.create()
    stream = read_topic_stream(
        spark, topic_path, files_per_batch=files_per_batch,
        kafka_servers=kafka_servers, kafka_topic=kafka_topic,
        starting_offsets=starting_offsets, max_offsets_per_batch=max_offsets_per_batch,
    )

    def process(batch: DataFrame, epoch: int) -> None:
        store.write_batch(batch, epoch)
        if batch_hook is not None:
            batch_hook(epoch)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_post_ingest(spark: SparkSession, store: PostStore, topic_path: str, checkpoint: str,
                    files_per_batch: int | None = None, batch_hook=None) -> None:
    """Drain the topic folder through the ingest stream and wait for it to finish."""
    query = start_post_ingest(
        spark, store, topic_path, checkpoint, files_per_batch=files_per_batch, batch_hook=batch_hook
    )
    query.awaitTermination()
