"""DataFrame operators over the post message topic.

Input is a message DataFrame with at least ``seq`` (arrival order), ``ts``
(broker time) and ``value`` (the JSON payload). Every operator is a plain
``DataFrame -> DataFrame`` function, so the same code serves batch reads of the
topic and each micro-batch of the streaming job.

Aggregations keyed by post id use partial (map-side) aggregation, so a story
that appears in a tenth of all messages is reduced inside every task before the
shuffle rather than landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.functions import documents as docs
from driftwood.functions.timeparts import utc_day, utc_day_of_seconds, utc_hour
from driftwood.operators.barrier import evaluate_once
from driftwood.operators.sequence import previous_in_key, running_sums, top_k, with_positions

# A micro-batch spans two seconds of broker time.
BATCH_SECONDS = 2
# Rows of one post id handled together by order-dependent operators.
SEQ_CHUNK = 1_000_000
# Micro-batches summed together when computing running totals (one day).
BATCH_CHUNK = 86_400 // BATCH_SECONDS

# Decoded post fields in output order (``by`` is renamed ``author``).
DECODED_FIELD_ORDER = ("id", "by", "descendants", "kids", "score", "time", "title", "type", "url")


def micro_batch_id(ts: Column) -> Column:
    """The micro-batch of a message: floor(unix seconds of ts / 2)."""
    return F.floor(F.unix_seconds(ts) / F.lit(BATCH_SECONDS)).cast("bigint")


def decode_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode every payload into the nine post fields plus a status and a batch id.

    ok and no_author rows carry the decoded values (absent numbers 0, absent
    strings and kids NULL); null_doc and malformed rows carry NULL fields.
    """
    decoded = docs.decode_post_columns(messages, "value")
    out = {"by": "author"}
    return evaluate_once(
        decoded.select(
            F.col("seq"),
            F.col("ts"),
            micro_batch_id(F.col("ts")).alias("batch_id"),
            F.col("status"),
            *[F.col(f"_out_{n}").alias(out.get(n, n)) for n in DECODED_FIELD_ORDER],
            *[F.col(k) for k in keep],
        )
    )


def scored(decoded: DataFrame) -> DataFrame:
    """Messages that count towards score metrics: ok and no_author."""
    return decoded.where(F.col("status").isin(docs.OK, docs.NO_AUTHOR))


def storable(decoded: DataFrame) -> DataFrame:
    """Messages that may update the posts table: ok only."""
    return decoded.where(F.col("status") == docs.OK)


def is_reject() -> Column:
    """Whether a decoded message cannot be stored: a malformed payload or a post without an author."""
    return F.col("status").isin(docs.MALFORMED, docs.NO_AUTHOR)


def latest_posts(decoded: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Current state per post id: the ok message with the greatest seq wins.

    ``max_by`` is an ordinary aggregate, so each task reduces its own rows per id
    before the shuffle; a hot id costs one row per task, not one row per message.
    """
    carried = ["author", "score", "seq", *extra]
    winner = F.max_by(F.struct(*carried), F.col("seq")).alias("_w")
    state = storable(decoded).groupBy("id").agg(winner)
    return state.select("id", *[F.col(f"_w.{c}").alias(c) for c in carried])


def batch_score_totals(decoded: DataFrame) -> DataFrame:
    """Per micro-batch: score sum (as double) and number of ok and no_author messages."""
    return scored(decoded).groupBy("batch_id").agg(
        F.sum(F.col("score").cast("double")).alias("total"),
        F.count(F.lit(1)).alias("count"),
    )


def batch_avg_score(totals: DataFrame) -> DataFrame:
    """Mean score of each micro-batch on its own (not cumulative)."""
    return totals.select("batch_id", (F.col("total") / F.col("count")).alias("avg_score"))


def current_avg_score(totals: DataFrame) -> DataFrame:
    """The average of the newest non-empty micro-batch; no row when there is none.

    A global aggregate over per-batch rows: one small row per batch, reduced
    partially in every task.
    """
    newest = totals.agg(
        F.max("batch_id").alias("batch_id"),
        F.max_by(F.col("total") / F.col("count"), F.col("batch_id")).alias("avg_score"),
    )
    return newest.where(F.col("batch_id").isNotNull())


def running_avg_score(totals: DataFrame) -> DataFrame:
    """Cumulative message count and mean score after each micro-batch."""
    cum = running_sums(totals, "batch_id", ["total", "count"], BATCH_CHUNK)
    return cum.select(
        "batch_id",
        F.col("cum_count").cast("bigint").alias("messages"),
        (F.col("cum_total") / F.col("cum_count")).alias("avg_score"),
    )


def status_counts(decoded: DataFrame) -> DataFrame:
    return decoded.groupBy("status").agg(F.count(F.lit(1)).alias("messages"))


def batch_status_counts(decoded: DataFrame) -> DataFrame:
    return decoded.groupBy("batch_id", "status").agg(F.count(F.lit(1)).alias("messages"))


def post_rejects(decoded_with_value: DataFrame) -> DataFrame:
    """Messages that cannot be stored: malformed payloads and posts without an author."""
    bad = decoded_with_value.where(is_reject())
    return bad.select("seq", "ts", "status", "value")


def batch_distinct_posts(decoded: DataFrame) -> DataFrame:
    """Per micro-batch: messages, distinct post ids, and the most messages sharing one id."""
    per_id = scored(decoded).groupBy("batch_id", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("batch_id").agg(
        F.sum("n").cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.max("n").alias("max_repeats"),
    )


def hourly_message_counts(decoded: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: all messages, ok messages, distinct ids of ok/no_author ones."""
    hourly = decoded.withColumn("hour", utc_hour(F.col("ts")))
    countable_id = F.when(F.col("status").isin(docs.OK, docs.NO_AUTHOR), F.col("id"))
    return hourly.groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("status") == docs.OK, F.lit(1))).alias("ok_messages"),
        F.countDistinct(countable_id).alias("distinct_ids"),
    )


def author_activity(decoded: DataFrame) -> DataFrame:
    """Per author of ok messages: messages, distinct posts, first and last arrival."""
    return storable(decoded).groupBy(F.col("author")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("id").alias("posts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def hot_post_per_day(decoded: DataFrame) -> DataFrame:
    """The post id with the most ok/no_author messages on each UTC day (ties to the smaller id)."""
    daily = scored(decoded).withColumn("day", utc_day(F.col("ts")))
    per_id = daily.groupBy("day", "id").agg(F.count(F.lit(1)).alias("messages"))
    # Highest count first, then smallest id: maximise (messages, -id).
    best = per_id.groupBy("day").agg(
        F.max(F.struct(F.col("messages"), (-F.col("id")).alias("neg_id"))).alias("_best"),
        F.sum("messages").alias("_day_total"),
    )
    return best.select(
        "day",
        (-F.col("_best.neg_id")).alias("id"),
        F.col("_best.messages").alias("messages"),
        (F.col("_best.messages") / F.col("_day_total")).alias("share"),
    )


def score_history(decoded: DataFrame) -> DataFrame:
    """Per post id over ok/no_author messages: count, first and last score by seq, min and max."""
    return scored(decoded).groupBy("id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min_by("score", "seq").alias("first_score"),
        F.max_by("score", "seq").alias("last_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def score_deltas(decoded: DataFrame) -> DataFrame:
    """Score change of each ok/no_author message against the same id's previous one."""
    rows = scored(decoded).select("seq", "id", "score")
    with_prev = previous_in_key(rows, ["id"], "seq", ["score"], SEQ_CHUNK)
    return with_prev.select(
        "seq", "id", "score", "prev_score",
        F.try_subtract("score", "prev_score").alias("delta"),
    )


def post_change_log(decoded: DataFrame) -> DataFrame:
    """Every ok message that is its id's first or changes the stored author or score."""
    rows = storable(decoded).select("seq", "id", "author", "score")
    with_prev = previous_in_key(rows, ["id"], "seq", ["author", "score"], SEQ_CHUNK)
    # An ok message always has an author, so a NULL previous author means "first message".
    changed = (
        F.col("prev_author").isNull()
        | (F.col("author") != F.col("prev_author"))
        | (F.col("score") != F.col("prev_score"))
    )
    return with_prev.where(changed).select(
        "seq", "id", "author", "score", "prev_author", "prev_score"
    )


def top_posts_by_score(state: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("score").desc(), F.col("id").asc()]
    return top_k(state.select("id", "author", "score"), order, k)


def top_authors(state: DataFrame, k: int = 10) -> DataFrame:
    per_author = state.groupBy("author").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.col("score").cast("bigint")).alias("total_score"),
    )
    order = [F.col("posts").desc(), F.col("author").asc_nulls_last()]
    return top_k(per_author, order, k)


def post_type_counts(state: DataFrame) -> DataFrame:
    return state.groupBy("type").agg(F.count(F.lit(1)).alias("posts"))


def posts_created_per_day(state: DataFrame) -> DataFrame:
    day = utc_day_of_seconds(F.col("time"))
    return state.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("posts"))


def url_host_counts(state: DataFrame) -> DataFrame:
    host = docs.url_host(F.col("url"))
    return state.groupBy(host.alias("host")).agg(F.count(F.lit(1)).alias("posts"))


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payload texts published more than once, with copies and first/last seq."""
    grouped = messages.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return grouped.where(F.col("copies") >= 2)


def reject_summary_daily(decoded: DataFrame) -> DataFrame:
    """Per UTC day of arrival and reject status: messages and distinct decoded post ids."""
    bad = decoded.where(is_reject())
    return bad.groupBy(utc_day(F.col("ts")).alias("day"), "status").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("id").alias("posts"),
    )


def reject_fields_daily(decoded: DataFrame) -> DataFrame:
    """Malformed messages per UTC day and first wrong field; ``decoded`` must carry ``value``."""
    malformed = decoded.where(F.col("status") == docs.MALFORMED)
    return malformed.groupBy(
        utc_day(F.col("ts")).alias("day"), docs.wrong_field(F.col("value")).alias("field")
    ).agg(F.count(F.lit(1)).alias("messages"))


def widened_topic(messages: DataFrame, partitions: int = 8) -> DataFrame:
    """The messages dealt to ``partitions`` by post id, each keyed with its id and numbered anew.

    Offsets count a partition's messages from 0 in the order of ``seq``. All are numbered in
    one range-partitioned pass, so a partition with a hot post is spread over many tasks.
    Messages without a usable document have no key and go to partition 0.
    """
    decoded = decode_messages(messages, keep=("value",))
    usable = F.col("status").isin(docs.OK, docs.NO_AUTHOR)
    dealt = decoded.select(
        F.when(usable, F.pmod("id", F.lit(partitions))).otherwise(0).cast("int").alias("partition"),
        F.when(usable, F.col("id").cast("string")).alias("key"), "seq", "ts", "value")
    placed = with_positions(dealt, [F.col("partition"), F.col("seq")], "place")
    first = placed.groupBy("partition").agg(F.min("place").alias("first"))  # one row for each partition
    return placed.join(F.broadcast(first), "partition").select(
        "partition", (F.col("place") - F.col("first")).alias("offset"), "key", "seq", "ts", "value")


def deleted_posts(messages: DataFrame) -> DataFrame:
    """``id`` and ``deleted_seq`` of posts whose newest ok or no_author message says ``"deleted": true``."""
    flag = F.from_json("value", "deleted variant", docs.POST_JSON_OPTIONS)["deleted"]
    rows = scored(decode_messages(messages, keep=("value",))).select("id", "seq", F.coalesce(F.to_json(flag) == "true", F.lit(False)).alias("deleted"))
    newest = rows.groupBy("id").agg(F.max("seq").alias("deleted_seq"), F.max_by("deleted", "seq").alias("deleted"))
    return newest.where("deleted").select("id", "deleted_seq")
