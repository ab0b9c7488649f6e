"""Operators over fetched item documents: item types, comment trees and parent chains.

An item is an ``item_docs`` row whose body is one JSON object; fields are read by
name. Comment trees are walked with iterative DataFrame joins: a breadth-first
frontier for tree sizes and pointer jumping for parent chains. Each round's
result is checkpointed to the shared checkpoint folder, which cuts the lineage
so a lost executor recomputes one round, not the whole walk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.functions import documents as docs
from driftwood.operators.barrier import evaluate_once

# The fields read from an item; those left as VARIANT may have any type.
ITEM_JSON_SCHEMA = (
    "`by` variant, type variant, deleted variant, parent variant, kids variant, descendants variant, _corrupt_record string"
)

# Parent-chain outcomes.
ROOT_OK = "ok"
BROKEN = "broken"
CYCLE = "cycle"

# Orphan reasons, in the order they are tested.
NO_PARENT = "no_parent"
PARENT_MISSING = "parent_missing"
NOT_LISTED = "not_listed"


def flatten_documents(items: DataFrame) -> DataFrame:
    """Each item body on one line: every CR and LF removed, other characters kept."""
    return items.select("id", docs.strip_line_breaks(F.col("body")).alias("value"))


def _integer(value: Column) -> Column:
    """A VARIANT as a 64-bit integer if it is written as one, else NULL."""
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def parse_items(items: DataFrame) -> DataFrame:
    """Items with the fields the tree operators need.

    kids are the integer elements of an array ``kids`` (anything else gives no
    edges); parent is an integer ``parent`` field or NULL. Of a repeated field the last
    one counts, as in messages.
    """
    body = F.col("body")
    parsed = items.select("id", "body", F.from_json(body, ITEM_JSON_SCHEMA, docs.POST_JSON_OPTIONS).alias("_j"))
    is_item = F.col("_j._corrupt_record").isNull() & docs.starts_as_object(body) & docs.is_one_value(body)
    kids = F.transform(F.try_variant_get("_j.kids", "$", "array<variant>"), _integer)
    fields = parsed.select(
        "id",
        F.coalesce(is_item, F.lit(False)).alias("_is_item"),
        F.try_variant_get("_j.by", "$", "string").alias("author"),
        F.try_variant_get("_j.type", "$", "string").alias("type"),
        F.coalesce(F.to_json("_j.deleted") == "true", F.lit(False)).alias("deleted"),
        _integer(F.col("_j.parent")).alias("parent"),
        F.filter(kids, lambda k: k.isNotNull()).alias("kids"),
        F.coalesce(_integer(F.col("_j.descendants")), F.lit(0).cast("bigint")).alias("descendants"),
    )
    return evaluate_once(fields).where(F.col("_is_item")).drop("_is_item")


def item_type_counts(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("type").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("deleted"), F.lit(1))).alias("deleted"),
    )


def kid_edges(parsed: DataFrame) -> DataFrame:
    """Distinct (src, dst) edges from every item to each id in its kids array."""
    edges = parsed.select(F.col("id").alias("src"), F.explode("kids").alias("dst"))
    return edges.where(F.col("dst").isNotNull()).distinct()


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _cut(df: DataFrame) -> DataFrame:
    """Write one round's result to the shared checkpoint folder, cutting its lineage."""
    return df.checkpoint(eager=True)


def thread_sizes(parsed: DataFrame) -> DataFrame:
    """For each story: distinct ids reachable along kids edges, and the deepest shortest distance.

    Breadth-first from all stories at once: each round joins the frontier with the
    edge list on the frontier node and keeps only (story, node) pairs not seen
    before, so cycles and shared kids are counted once. The loop ends when a round
    adds nothing; its length is the depth of the deepest tree.
    """
    # Every round joins the edge list; it is derived from the parsed documents once.
    edges = _cut(kid_edges(parsed))
    stories = parsed.where(F.col("type") == "story").select(F.col("id").alias("story_id"))
    start = _cut(stories.select("story_id", F.col("story_id").alias("node"), F.lit(0).alias("depth")))
    # The visited set is the union of every round's checkpointed frontier, so its
    # lineage stays one scan per round without being rewritten each round.
    layers = [start]
    frontier = start
    round_no = 0
    while True:
        round_no += 1
        seen = _union(layers)
        step = (
            frontier.join(edges, frontier["node"] == edges["src"], "inner")
            .select("story_id", F.col("dst").alias("node"))
            .distinct()
        )
        fresh = step.join(seen.select("story_id", "node"), ["story_id", "node"], "left_anti")
        fresh = _cut(fresh.withColumn("depth", F.lit(round_no)))
        if fresh.isEmpty():
            break
        layers.append(fresh)
        frontier = fresh
    seen = _union(layers)
    reached = seen.where(F.col("depth") > 0).groupBy("story_id").agg(
        F.count(F.lit(1)).alias("thread_size"), F.max("depth").alias("max_depth")
    )
    return start.select("story_id").join(reached, "story_id", "left").select(
        "story_id",
        F.coalesce("thread_size", F.lit(0)).cast("bigint").alias("thread_size"),
        F.coalesce("max_depth", F.lit(0)).cast("int").alias("max_depth"),
    )


def descendants_mismatch(parsed: DataFrame, sizes: DataFrame) -> DataFrame:
    declared = parsed.where(F.col("type") == "story").select(
        F.col("id").alias("story_id"), "descendants"
    )
    joined = declared.join(sizes, "story_id", "inner")
    return joined.where(F.col("descendants") != F.col("thread_size")).select(
        "story_id", "descendants", "thread_size"
    )


def comment_roots(parsed: DataFrame) -> DataFrame:
    """For every comment: the item at the top of its parent chain and the steps to it.

    Pointer jumping: every item points one step up (or is a terminal: a root with
    no parent, or a broken link to an id that is not an item). Each round replaces
    a pointer with its target's pointer and adds the distances, doubling the
    distance covered, so a chain of length L resolves in about log2(L) rounds.
    A round that resolves nothing means the remaining chains never end: they run
    into a cycle.
    """
    # Read twice below; written down, the documents are parsed once.
    parsed = _cut(parsed.select("id", "parent", "type"))
    item_ids = parsed.select(F.col("id").alias("target"), F.lit(True).alias("_is_item"))
    base = parsed.select("id", "parent", (F.col("type") == "comment").alias("_comment")).join(
        item_ids, F.col("parent") == F.col("target"), "left"
    )
    # state: open (points at an item), ok (reached a root), broken (points at a non-item).
    ptr = base.select(
        "id",
        F.coalesce("_comment", F.lit(False)).alias("_comment"),
        F.when(F.col("parent").isNull(), F.col("id")).otherwise(F.col("parent")).alias("target"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(F.col("parent").isNull(), F.lit(ROOT_OK))
        .when(F.col("_is_item").isNull(), F.lit(BROKEN))
        .otherwise(F.lit("open"))
        .alias("state"),
    )
    ptr = _cut(ptr)
    open_count = ptr.where(F.col("state") == "open").count()
    while open_count > 0:
        hop = ptr.select(
            F.col("id").alias("_via"),
            F.col("target").alias("_t"),
            F.col("dist").alias("_d"),
            F.col("state").alias("_s"),
        )
        opened = ptr.where(F.col("state") == "open")
        done = ptr.where(F.col("state") != "open")
        stepped = opened.join(hop, opened["target"] == hop["_via"], "inner").select(
            "id",
            "_comment",
            F.col("_t").alias("target"),
            (F.col("dist") + F.col("_d")).alias("dist"),
            F.col("_s").alias("state"),
        )
        ptr = _cut(done.unionByName(stepped))
        still_open = ptr.where(F.col("state") == "open").count()
        if still_open == open_count:
            break
        open_count = still_open
    # Every item keeps its row in the pointer table, so comments are read from it
    # rather than from the documents again.
    resolved = ptr.where(F.col("_comment"))
    status = F.when(F.col("state") == "open", F.lit(CYCLE)).otherwise(F.col("state"))
    is_ok = F.col("state") == ROOT_OK
    return resolved.select(
        "id",
        F.when(is_ok, F.col("target")).alias("root_id"),
        F.when(is_ok, F.col("dist")).cast("int").alias("depth"),
        status.alias("status"),
    )


def orphan_comments(parsed: DataFrame) -> DataFrame:
    """Comments whose parent is absent, not an item, or does not list the comment as a kid."""
    parsed = _cut(parsed.select("id", "parent", "type", "kids"))  # read three times below
    comments = parsed.where(F.col("type") == "comment").select("id", "parent")
    listed = kid_edges(parsed).select(
        F.col("src").alias("parent"), F.col("dst").alias("id"), F.lit(True).alias("_listed")
    )
    parents = parsed.select(F.col("id").alias("parent"), F.lit(True).alias("_parent_item"))
    joined = comments.join(parents, "parent", "left").join(listed, ["parent", "id"], "left")
    reason = (
        F.when(F.col("parent").isNull(), F.lit(NO_PARENT))
        .when(F.col("_parent_item").isNull(), F.lit(PARENT_MISSING))
        .when(F.col("_listed").isNull(), F.lit(NOT_LISTED))
    )
    return joined.select("id", "parent", reason.alias("reason")).where(F.col("reason").isNotNull())
