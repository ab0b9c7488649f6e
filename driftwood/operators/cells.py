"""The keyed cell layout of a wide-column post store: export, read-back and checks.

One logical table holds two kinds of row. Post rows are keyed by the post id as
8 bytes with cells ``post:author`` (UTF-8) and ``post:score`` (4-byte int); the
single metric row is keyed by the text ``analytics`` with ``analysis:avg_score``
(8-byte double). Cells carry versions (``cell_ts``); the newest version wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.functions import binary as b

POST_FAMILY = "post"
METRIC_FAMILY = "analysis"
AUTHOR = "author"
SCORE = "score"
AVG_SCORE = "avg_score"

# Anomaly reasons, in the order they are tested.
BAD_ROW_KEY = "bad_row_key"
BAD_FAMILY = "bad_family"
BAD_QUALIFIER = "bad_qualifier"
BAD_LENGTH = "bad_length"


def export_cells(posts: DataFrame, current_avg: DataFrame) -> DataFrame:
    """Current posts and the current average as (row_key, family, qualifier, value) bytes."""
    key = b.long_to_bytes(F.col("id"))
    post_cells = posts.select(
        key.alias("row_key"),
        F.lit(POST_FAMILY).alias("family"),
        F.explode(
            F.array(
                F.struct(F.lit(AUTHOR).alias("q"), b.string_to_bytes(F.col("author")).alias("v")),
                F.struct(F.lit(SCORE).alias("q"), b.int_to_bytes(F.col("score")).alias("v")),
            )
        ).alias("cell"),
    ).select("row_key", "family", F.col("cell.q").alias("qualifier"), F.col("cell.v").alias("value"))
    metric_cells = current_avg.select(
        b.metric_row_key().alias("row_key"),
        F.lit(METRIC_FAMILY).alias("family"),
        F.lit(AVG_SCORE).alias("qualifier"),
        b.double_to_bytes(F.col("avg_score")).alias("value"),
    )
    return post_cells.unionByName(metric_cells)


def decode_post_cells(cells: DataFrame) -> DataFrame:
    """Newest author and score per post id from 8-byte-keyed ``post`` cells.

    One grouped aggregate: ``max_by`` picks each qualifier's newest version, with
    partial aggregation before the shuffle. Exact repeated rows cannot change a
    ``max_by``, so no separate de-duplication pass is needed.
    """
    post = cells.where(
        (F.col("family") == POST_FAMILY)
        & F.col("qualifier").isin(AUTHOR, SCORE)
        & (F.octet_length("row_key") == 8)
    ).select(
        b.bytes_to_long(F.col("row_key")).alias("id"), "qualifier", "cell_ts", "value"
    )

    def newest(qualifier: str):
        is_q = F.col("qualifier") == qualifier
        return F.max_by(F.when(is_q, F.col("value")), F.when(is_q, F.col("cell_ts")))

    state = post.groupBy("id").agg(
        newest(AUTHOR).alias("_author"), newest(SCORE).alias("_score")
    )
    return state.select(
        "id",
        b.bytes_to_string(F.col("_author")).alias("author"),
        b.bytes_to_int(F.col("_score")).alias("score"),
    )


def stored_avg_score(cells: DataFrame) -> DataFrame:
    """The newest 8-byte ``analysis:avg_score`` version of the metric row, decoded; 0 or 1 row."""
    metric = cells.where(
        (F.col("row_key") == b.metric_row_key())
        & (F.col("family") == METRIC_FAMILY)
        & (F.col("qualifier") == AVG_SCORE)
        & (F.octet_length("value") == 8)
    )
    newest = metric.agg(
        F.max("cell_ts").alias("cell_ts"), F.max_by("value", "cell_ts").alias("value")
    )
    return newest.where(F.col("cell_ts").isNotNull()).select(
        b.bytes_to_double(F.col("value")).alias("avg_score")
    )


def cell_anomalies(cells: DataFrame) -> DataFrame:
    """Distinct stored cells that do not fit the layout, with the first failing check."""
    key_len = F.octet_length("row_key")
    is_metric_key = F.col("row_key") == b.metric_row_key()
    family, qualifier = F.col("family"), F.col("qualifier")
    value_len = F.octet_length("value")
    reason = (
        F.when(~((key_len == 8) | is_metric_key), F.lit(BAD_ROW_KEY))
        .when(~family.isin(POST_FAMILY, METRIC_FAMILY), F.lit(BAD_FAMILY))
        .when(
            ((family == POST_FAMILY) & ~qualifier.isin(AUTHOR, SCORE))
            | ((family == METRIC_FAMILY) & (qualifier != AVG_SCORE)),
            F.lit(BAD_QUALIFIER),
        )
        .when(
            ((family == POST_FAMILY) & (qualifier == SCORE) & (value_len != 4))
            | ((family == METRIC_FAMILY) & (qualifier == AVG_SCORE) & (value_len != 8)),
            F.lit(BAD_LENGTH),
        )
    )
    flagged = cells.select("row_key", "family", "qualifier", "cell_ts", reason.alias("reason"))
    # Rows equal in key, family, qualifier and version are exact copies.
    return flagged.where(F.col("reason").isNotNull()).dropDuplicates(
        ["row_key", "family", "qualifier", "cell_ts"]
    )


def merge_post_state(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed state on top of stored state: a feed id replaces both stored values."""
    s = stored.select("id", F.col("author").alias("_s_author"), F.col("score").alias("_s_score"))
    f = feed.select(
        "id", F.col("author").alias("_f_author"), F.col("score").alias("_f_score"),
        F.lit(True).alias("_in_feed"),
    )
    both = s.join(f, "id", "full_outer")
    from_feed = F.col("_in_feed").isNotNull()
    return both.select(
        "id",
        F.when(from_feed, F.col("_f_author")).otherwise(F.col("_s_author")).alias("author"),
        F.when(from_feed, F.col("_f_score")).otherwise(F.col("_s_score")).alias("score"),
    )


def merge_metric(feed_avg: DataFrame, stored_avg: DataFrame) -> DataFrame:
    """The feed's newest batch average when there is one, else the stored average."""
    feed = feed_avg.select("avg_score", F.lit("feed").alias("source"), F.lit(0).alias("_pref"))
    stored = stored_avg.select("avg_score", F.lit("stored").alias("source"), F.lit(1).alias("_pref"))
    both = feed.unionByName(stored)
    best = both.agg(F.min_by(F.struct("avg_score", "source"), "_pref").alias("_m"), F.count(F.lit(1)).alias("_n"))
    return best.where(F.col("_n") > 0).select("_m.avg_score", "_m.source")


def score_drift(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """(id, stored_score, feed_score, delta) for ids in both states whose scores differ."""
    s = stored.select("id", F.col("score").alias("stored_score"))
    f = feed.select("id", F.col("score").alias("feed_score"))
    both = s.join(f, "id", "inner")
    return both.where(~F.col("stored_score").eqNullSafe(F.col("feed_score"))).select(
        "id", "stored_score", "feed_score",
        (F.col("feed_score").cast("bigint") - F.col("stored_score").cast("bigint")).alias("delta"),
    )


def purge_posts(stored: DataFrame, deleted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored posts that stay, and those removed with the ``deleted_seq`` of ``deleted`` (one row per id)."""
    return stored.join(deleted, "id", "left_anti"), stored.join(deleted, "id")
