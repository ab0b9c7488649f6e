"""The prefix trie of many conversations: what they share from the start, and what that saves.

A node is a distinct sequence of first turns. Each prefix of a conversation is known by a
128-bit mark, the exclusive or of the marks of its turns at their places, so no task ever
holds a conversation's texts. Equal conversations are collapsed first, into one sequence
with a weight and a list of who ends there. Sequences that are proper prefixes of others
fall away by an anti-join, which leaves the leaves. Only then are the prefixes of each
distinct sequence laid out and added up.

Sums over a subtree need no walk either. A node belongs to the sequence through it with
the smallest conversation id. The nodes of a sequence from some depth on are then its own,
and each adds once to all prefixes of that sequence, which are just the nodes above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.session import ensure_checkpoint_dir

TURNS_PER_PART = 10_000
IDS_PER_PART = 10_000
SALTS = 16
NODE = ["depth", "mark_a", "mark_b"]


def _from_parts(rows: DataFrame, order: Column, running: dict[str, Column]) -> DataFrame:
    """Add each of ``running``, an aggregate, over all rows of a conversation up to a row.

    Each part is added up on its own and then moved on by what the parts before it hold.
    """
    inside = Window.partitionBy("conv_id", "part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("of").orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(F.col("conv_id").alias("of"), F.col("part").alias("of_part")) \
        .agg(*(total.alias(f"part_{name}") for name, total in running.items()))
    xor = [name for name in running if name.startswith("mark")]
    before = parts.select("of", "of_part", *(
        F.coalesce((F.bit_xor if name in xor else F.sum)(f"part_{name}").over(earlier), F.lit(0)).alias(f"before_{name}")
        for name in running))
    added = rows.select("*", *(total.over(inside).alias(f"own_{name}") for name, total in running.items())) \
        .join(before, (F.col("conv_id") == F.col("of")) & (F.col("part") == F.col("of_part")))
    return added.select(*rows.columns, *(
        (F.col(f"own_{n}").bitwiseXOR(F.col(f"before_{n}")) if n in xor else F.col(f"own_{n}") + F.col(f"before_{n}")).alias(n)
        for n in running))


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` from 1, the marks of the turns up to there, their ``chars`` and those of the last.

    Long conversations are cut into parts by turn number, so none is handled in one task.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit(-(1 << 62))).alias("part"), "turn",
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("b"), role, text).alias("b"), F.length(text).cast("long").alias("last_chars"))
    order = F.struct(F.col("turn").isNotNull(), "turn", "a", "b")
    placed = _from_parts(rows.checkpoint(), order, {"depth": F.count("*")})
    marked = placed.select("conv_id", "part", "depth", F.xxhash64("depth", "a").alias("turn_a"), F.xxhash64("depth", "b").alias("turn_b"), "last_chars")
    sums = {"mark_a": F.bit_xor("turn_a"), "mark_b": F.bit_xor("turn_b"), "chars": F.sum("last_chars")}
    return _from_parts(marked.checkpoint(), F.col("depth"), sums).select("conv_id", *NODE, "chars", "last_chars")


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ``conv_id`` values that end there, ascending, with commas between them.

    Ids are joined in parts, and a part at a time is added to the digest, so a sequence
    that very many conversations share is never in memory as a whole.
    """
    parts = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_PER_PART).alias("part")) \
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    columns = [*NODE, "ends_sha256"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if key == node:
                    sha.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, sha.hexdigest()))
                node, sha = key, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names=columns)
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, sha.hexdigest())], names=columns)

    return parts.repartition(*NODE).sortWithinPartitions(*NODE, "part").drop("part") \
        .mapInArrow(digest, "depth long, mark_a long, mark_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id``: the smallest conversation through the node, ``depth``: its turns,
    ``parent_conv_id``: that of the node above (null at the root), ``n_convs``,
    ``n_children``, ``n_leaves`` below or at it, ``saved_chars``: characters that need not
    be held again because conversations share the nodes below or at it, ``ends_sha256``.

    Turns go by number, null first; equal numbers go by a hash of role and text. A null
    role or text counts as empty, and a null ``conv_id`` is no conversation. Repeated rows
    are turns of their own. ``conversations`` may name conversations (``conv_id``) without
    turns. With no conversation at all there is no node, not even a root.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    prefixes = conversation_prefixes(turns).checkpoint()
    last = F.max_by(F.struct("mark_a", "mark_b", "chars"), "depth")
    whole = prefixes.groupBy("conv_id").agg(F.max("depth").alias("depth"), last.alias("last")).select("conv_id", "depth", "last.*")
    if conversations is not None:
        named = conversations.select("conv_id").where("conv_id is not null").distinct()
        whole = named.join(whole, "conv_id", "left").select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in (*NODE, "chars"))) \
            .union(whole.join(named, "conv_id", "left_anti"))
    whole = whole.checkpoint()

    # Equal conversations as one sequence, under the smallest id.
    sequences = whole.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.max("chars").alias("all_chars"))
    sequences = sequences.withColumnRenamed("depth", "turns").checkpoint()
    of_sequence = sequences.select("conv_id", "turns", "weight", "all_chars")
    laid_out = prefixes.join(of_sequence, "conv_id").select(
        "conv_id", "turns", "weight", *NODE, "last_chars", (F.col("all_chars") - F.col("chars") + F.col("last_chars")).alias("rest"))
    zero = F.lit(0).cast("long")
    laid_out = laid_out.union(of_sequence.select("conv_id", "turns", "weight", zero, zero, zero, zero, "all_chars")).checkpoint()

    inner = laid_out.where("depth < turns").select(*NODE).distinct()
    leaves = sequences.withColumnRenamed("turns", "depth").join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    marked = laid_out.join(leaves, "conv_id", "left")
    nodes = marked.groupBy(*NODE).agg(
        F.min("conv_id").alias("owner"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * F.col("rest")).alias("with_copies"), F.max("last_chars").alias("last_chars")).checkpoint()

    owned = nodes.groupBy("owner").agg(F.min("depth").alias("own_from"), F.sum("last_chars").alias("own_chars"))
    above = laid_out.join(owned, F.col("conv_id") == F.col("owner"))
    once = F.when(F.col("depth") < F.col("own_from"), F.col("own_chars")).otherwise(F.col("rest"))
    child = (F.col("depth") + 1 >= F.col("own_from")) & (F.col("depth") < F.col("turns"))
    below = above.groupBy(*NODE).agg(F.sum(once).alias("once"), F.count_if(child).alias("n_children"))

    # The first own node of a sequence hangs below a node of another one; the rest below its own.
    salt = F.pmod(F.xxhash64("conv_id"), F.lit(SALTS)).cast("int").alias("salt")
    hung = above.where("depth = own_from - 1").select(*NODE, "conv_id", salt)
    branching = nodes.join(hung.select(*NODE).distinct(), NODE, "left_semi") \
        .select(*NODE, F.col("owner").alias("parent"), F.explode(F.lit([*range(SALTS)])).alias("salt"))
    parents = hung.join(branching, [*NODE, "salt"]).select(F.col("conv_id").alias("owner"), (F.col("depth") + 1).alias("depth"), "parent")

    ends = digests_of_ends(whole.select("conv_id", *NODE))
    found = nodes.join(below, NODE).join(ends, NODE, "left").join(parents, ["owner", "depth"], "left")
    return found.select(
        F.col("owner").alias("conv_id"), "depth", F.when(F.col("depth") > 0, F.coalesce("parent", "owner")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", (F.col("with_copies") - F.col("once")).alias("saved_chars"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
