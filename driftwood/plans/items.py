"""Batch queries over fetched item documents (``item_docs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftwood.operators import influence
from driftwood.operators import items as item_ops
from driftwood.sources.tables import read_table

ITEM_TABLE = "item_docs"


def item_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fetched item documents table."""
    return read_table(spark, data_dir, ITEM_TABLE)


def parsed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item documents that are JSON objects, with type, deleted, parent, kids and descendants."""
    return item_ops.parse_items(item_docs(spark, data_dir))


def flatten_item_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item document on one line (CR and LF removed)."""
    return item_ops.flatten_documents(item_docs(spark, data_dir))


def item_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per type, and how many of them are deleted."""
    return item_ops.item_type_counts(parsed_items(spark, data_dir))


def thread_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per story: size and depth of its comment tree, following kids links."""
    return item_ops.thread_sizes(parsed_items(spark, data_dir))


def descendants_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stories whose declared comment count differs from their tree size."""
    parsed = parsed_items(spark, data_dir)
    return item_ops.descendants_mismatch(parsed, item_ops.thread_sizes(parsed))


def comment_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comment: the item at the top of its parent chain and its depth, or why none."""
    return item_ops.comment_roots(parsed_items(spark, data_dir))


def orphan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments whose parent is absent, unknown, or does not list them."""
    return item_ops.orphan_comments(parsed_items(spark, data_dir))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors of items by the replies they get and the influence of those who reply."""
    return influence.author_influence(parsed_items(spark, data_dir))
