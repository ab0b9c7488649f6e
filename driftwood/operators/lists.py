"""Operators over polled ranked lists and the paging of the feed producer.

A snapshot row is one poll ``(producer, poll)`` of the ranked id list, with the
list as a JSON array in ``body``. Identical re-deliveries of a poll are one poll.
A poll is valid when its body is a JSON array of 64-bit integers; a rank is the
0-based position in the list, repeats included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.functions.documents import is_one_value
from driftwood.operators.barrier import evaluate_once
from driftwood.operators.sequence import previous_in_key

PAGE_SIZE = 100
# Poll counters handled together when looking up a producer's previous poll.
POLL_CHUNK = 100_000

# Statuses of a polled list body.
NULL_BODY = "null_body"
MALFORMED = "malformed"
EMPTY = "empty"
OK = "ok"


def parse_id_list(body: Column) -> Column:
    """The list of ids when ``body`` is a JSON array of 64-bit integers, else NULL.

    Parsed once into a VARIANT: any integer that fits 64 bits reports as BIGINT,
    so decimals, strings, nested values and nulls inside the array all fail.
    """
    doc = F.try_parse_json(body)
    kind = F.schema_of_variant(doc)
    ids = F.try_variant_get(doc, "$", "array<bigint>")
    valid = (
        kind.isin("ARRAY<BIGINT>", "ARRAY<VOID>")
        & F.forall(ids, lambda x: x.isNotNull())
        & is_one_value(body)
    )
    return F.when(valid, ids)


def distinct_polls(snapshots: DataFrame) -> DataFrame:
    """One row per (producer, poll) with the number of identical deliveries.

    Re-deliveries are exact copies, so any row's ts and body stand for the poll.
    """
    return snapshots.groupBy("producer", "poll").agg(
        F.first("ts").alias("ts"),
        F.first("body").alias("body"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def parsed_polls(snapshots: DataFrame) -> DataFrame:
    """Distinct polls with ``ids`` (NULL when invalid) and ``n`` (the list length)."""
    polls = evaluate_once(distinct_polls(snapshots).withColumn("ids", parse_id_list(F.col("body"))))
    return polls.withColumn("n", F.size("ids"))


def valid_polls(snapshots: DataFrame) -> DataFrame:
    return parsed_polls(snapshots).where(F.col("ids").isNotNull())


def snapshot_parse_check(snapshots: DataFrame) -> DataFrame:
    polls = parsed_polls(snapshots)
    status = (
        F.when(F.col("body").isNull(), F.lit(NULL_BODY))
        .when(F.col("ids").isNull(), F.lit(MALFORMED))
        .when(F.col("n") == 0, F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )
    is_ok = status == OK
    return polls.select(
        "producer",
        "poll",
        status.alias("status"),
        F.when(is_ok, F.col("n")).otherwise(0).cast("bigint").alias("ids"),
        F.when(is_ok, F.size(F.array_distinct("ids"))).otherwise(0).cast("bigint").alias("distinct_ids"),
        "deliveries",
    )


def ranked_ids(polls: DataFrame) -> DataFrame:
    """One row per list position of each valid poll: (producer, poll, ts, rank, id)."""
    exploded = polls.select(
        "producer", "poll", "ts", "n", F.posexplode("ids").alias("rank", "id")
    )
    return exploded.withColumn("rank", F.col("rank").cast("int"))


def page_bounds(polls: DataFrame, wrap: str = "head", page_size: int = PAGE_SIZE) -> DataFrame:
    """Half-open page of ranks each poll forwards.

    ``wrap="head"``: start = poll * size while that is inside the list, else 0
    (after one pass every poll gets the first page). ``wrap="cycle"``: pages cycle
    through the list, start = (poll mod ceil(n / size)) * size.
    """
    n = F.col("n").cast("bigint")
    size = F.lit(page_size).cast("bigint")
    if wrap == "head":
        start = F.when(F.col("poll") * size < n, F.col("poll") * size).otherwise(F.lit(0))
    elif wrap == "cycle":
        pages = F.ceil(n / size)
        start = F.pmod(F.col("poll"), pages) * size
    else:
        raise ValueError(f"unknown wrap mode: {wrap}")
    with_start = polls.where(F.col("n") > 0).withColumn("page_start", start.cast("int"))
    return with_start.withColumn(
        "page_end", F.least(F.col("page_start") + page_size, F.col("n")).cast("int")
    )


def page_positions(polls: DataFrame, wrap: str = "head", page_size: int = PAGE_SIZE,
                   keep: Sequence[str] = ()) -> DataFrame:
    """One row per page position: (producer, poll, ts, rank, id), its ``page_offset`` and ``keep``.

    Only the page's slice of each list is exploded, never the whole list.
    """
    page = F.slice("ids", F.col("page_start") + 1, F.col("page_end") - F.col("page_start"))
    exploded = page_bounds(polls, wrap, page_size).select(
        "producer", "poll", "ts", "page_start", *keep, F.posexplode(page).alias("page_offset", "id")
    )
    return exploded.select(
        "producer", "poll", "ts",
        (F.col("page_start") + F.col("page_offset")).cast("int").alias("rank"),
        "id", "page_offset", *keep,
    )


def item_url(base: str) -> Column:
    """The endpoint URL of the item in column ``id``."""
    return F.concat(F.lit(base), F.col("id").cast("string"), F.lit(".json?print=pretty"))


def item_urls(positions: DataFrame, base: str) -> DataFrame:
    return positions.select("producer", "poll", "rank", "id", item_url(base).alias("url"))


def item_lookup(positions: DataFrame, items: DataFrame) -> DataFrame:
    """Attach each page position's item document; NULL when the item is unknown."""
    bodies = items.select("id", "body")
    joined = positions.join(bodies, on="id", how="left")
    return joined.select("producer", "poll", "rank", "id", "body")


def poll_page_coverage(positions: DataFrame, items: DataFrame) -> DataFrame:
    found_ids = items.where(F.col("body").isNotNull()).select("id", F.lit(1).alias("_found"))
    joined = positions.join(found_ids, on="id", how="left")
    per_poll = joined.groupBy("producer", "poll").agg(
        F.count(F.lit(1)).cast("int").alias("page_ids"),
        F.count("_found").cast("int").alias("found"),
    )
    return per_poll.withColumn("missing", (F.col("page_ids") - F.col("found")).cast("int"))


def listed_ids(polls: DataFrame) -> DataFrame:
    """One row per distinct id of each poll: (ts, id, rank), with the best of its ranks.

    Repeats are dropped inside each list, so polls per id can be counted without
    first shuffling every listed id to find them.
    """
    distinct = F.array_distinct("ids")
    all_ranks = F.transform("ids", lambda x, i: F.struct(x.alias("id"), i.alias("rank")))
    first_ranks = F.transform(
        distinct, lambda x: F.struct(x.alias("id"), (F.array_position("ids", x) - 1).cast("int").alias("rank"))
    )
    entries = F.when(F.size(distinct) == F.size("ids"), all_ranks).otherwise(first_ranks)
    return polls.select("ts", F.inline(entries))


def rank_history(polls: DataFrame) -> DataFrame:
    return listed_ids(polls).groupBy("id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.min("rank").cast("int").alias("best_rank"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def missing_items(polls: DataFrame, items: DataFrame) -> DataFrame:
    """Ids listed anywhere in a valid poll that have no fetched item row."""
    listed = listed_ids(polls).groupBy("id").agg(
        F.count(F.lit(1)).alias("polls"), F.min("rank").cast("int").alias("best_rank")
    )
    return listed.join(items.select("id"), on="id", how="left_anti")


def list_churn(polls: DataFrame) -> DataFrame:
    """Distinct ids entering and leaving the list between a producer's consecutive valid polls.

    Each poll meets the previous poll's whole list, so no id is shuffled on its own.
    """
    lists = polls.select("producer", "poll", "ids")
    with_prev = previous_in_key(lists, ["producer"], "poll", ["poll", "ids"], POLL_CHUNK)
    return with_prev.where(F.col("prev_poll").isNotNull()).select(
        "producer",
        "poll",
        "prev_poll",
        F.size(F.array_except("ids", "prev_ids")).cast("bigint").alias("entered"),
        F.size(F.array_except("prev_ids", "ids")).cast("bigint").alias("left"),
    )


def poll_gaps(snapshots: DataFrame) -> DataFrame:
    """Per producer: poll range, distinct polls, counter values missing and rows repeated."""
    per_poll = snapshots.groupBy("producer", "poll").agg(F.count(F.lit(1)).alias("rows"))
    per_producer = per_poll.groupBy("producer").agg(
        F.min("poll").alias("first_poll"),
        F.max("poll").alias("last_poll"),
        F.count(F.lit(1)).alias("polls"),
        F.sum("rows").alias("_rows"),
    )
    return per_producer.select(
        "producer",
        "first_poll",
        "last_poll",
        "polls",
        (F.col("last_poll") - F.col("first_poll") + 1 - F.col("polls")).alias("missing"),
        (F.col("_rows") - F.col("polls")).cast("bigint").alias("repeated"),
    )
