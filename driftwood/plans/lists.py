"""Batch queries over polled ranked lists (``list_snapshots``) and fetched items (``item_docs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftwood.operators import latency, lists, posts, ranking
from driftwood.plans import feed
from driftwood.sources.fetch import fetch_each_once
from driftwood.sources.tables import read_table

SNAPSHOT_TABLE = "list_snapshots"
ITEM_TABLE = "item_docs"
# Item endpoint prefix used when building item URLs.
DEFAULT_ITEM_BASE = "https://api.example/v0/item/"


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The polled ranked-list table."""
    return read_table(spark, data_dir, SNAPSHOT_TABLE)


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fetched item documents table."""
    return read_table(spark, data_dir, ITEM_TABLE)


def valid_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct polls whose body is a JSON array of 64-bit ids."""
    return lists.valid_polls(snapshots(spark, data_dir))


def head_page_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page position of every valid poll, pages restarting at the head."""
    return lists.page_positions(valid_polls(spark, data_dir), wrap="head")


def ranked_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed id of each valid poll, with its rank and the poll's time."""
    return lists.ranked_ids(valid_polls(spark, data_dir)).select("producer", "poll", "ts", "rank", "id")


def snapshot_parse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll: whether its body parsed, how many ids and distinct ids, deliveries."""
    return lists.snapshot_parse_check(snapshots(spark, data_dir))


def _page_select(spark: SparkSession, data_dir: str, wrap: str) -> DataFrame:
    bounds = lists.page_bounds(valid_polls(spark, data_dir), wrap=wrap)
    return bounds.select(
        "producer", "poll", bounds["n"].cast("int").alias("list_len"), "page_start", "page_end"
    )


def page_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page bounds of each poll when the start resets to the head past the list's end."""
    return _page_select(spark, data_dir, "head")


def page_select_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page bounds of each poll when pages cycle through the list."""
    return _page_select(spark, data_dir, "cycle")


def item_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page position with its fetched document (NULL when none)."""
    return lists.item_lookup(head_page_positions(spark, data_dir), items(spark, data_dir))


def item_urls(spark: SparkSession, data_dir: str, base: str = DEFAULT_ITEM_BASE) -> DataFrame:
    """The item endpoint URL of every page position."""
    return lists.item_urls(head_page_positions(spark, data_dir), base)


def missing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed ids with no fetched document, with how often and how high they were listed."""
    return lists.missing_items(valid_polls(spark, data_dir), items(spark, data_dir))


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id: polls listing it, best rank and first and last time seen."""
    return lists.rank_history(valid_polls(spark, data_dir))


def list_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids entering and leaving a producer's list between consecutive valid polls."""
    return lists.list_churn(valid_polls(spark, data_dir))


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer: poll counter range, missing counter values and repeated deliveries."""
    return lists.poll_gaps(snapshots(spark, data_dir))


def poll_page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll: page positions, how many have a fetched document, how many not."""
    return lists.poll_page_coverage(head_page_positions(spark, data_dir), items(spark, data_dir))


def poll_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll: the first message with a document of its page, and the seconds until it came."""
    messages = posts.scored(feed.decoded(spark, data_dir))
    return latency.poll_latency(head_page_positions(spark, data_dir), messages)


def document_fetch(spark: SparkSession, data_dir: str, base: str = DEFAULT_ITEM_BASE,
                   timeout: float = 10.0) -> DataFrame:
    """Each page position with the document at its item URL, or an error; a URL is fetched once."""
    urls = item_urls(spark, data_dir, base)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return urls.join(fetch_each_once(urls, partitions, timeout), "url", "left") \
        .select("producer", "poll", "rank", "id", "url", "body", "error")


def rank_vs_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed position with the score that the posts table held at the poll's time."""
    messages = posts.storable(feed.decoded(spark, data_dir))
    return ranking.rank_vs_score(ranked_ids(spark, data_dir), messages)
