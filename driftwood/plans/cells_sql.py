"""DuckDB reference SQL for the keyed-cell queries (views ``stored_cells``, ``feed_messages``)."""

from driftwood.plans.feed_sql import DECODED_MESSAGES_SQL

# Signed big-endian integer of a blob of up to 8 bytes.
_SIGNED = """CAST(CAST(CAST('0x' || hex({b}) AS UBIGINT) AS HUGEINT)
      - CASE WHEN CAST(CAST('0x' || hex({b}) AS UBIGINT) AS HUGEINT) >= {half} THEN {full} ELSE 0 END AS {t})"""


def _signed(blob: str, bits: int, sql_type: str) -> str:
    return _SIGNED.format(b=blob, half=2 ** (bits - 1), full=2**bits, t=sql_type)


_CELL_STATE = f"""
post_cells AS (
  SELECT DISTINCT {_signed('row_key', 64, 'BIGINT')} AS id, qualifier, cell_ts, value
  FROM stored_cells
  WHERE family = 'post' AND qualifier IN ('author', 'score') AND octet_length(row_key) = 8
),
newest AS (
  SELECT id,
         arg_max(value, cell_ts) FILTER (WHERE qualifier = 'author') AS a,
         arg_max(value, cell_ts) FILTER (WHERE qualifier = 'score') AS s
  FROM post_cells GROUP BY id
),
stored_state AS (
  SELECT id, decode(a) AS author,
         CASE WHEN octet_length(s) = 4 THEN {_signed('s', 32, 'INTEGER')} END AS score
  FROM newest
)
"""

CELL_DECODE_SQL = "WITH " + _CELL_STATE + "SELECT id, author, score FROM stored_state"

CELL_ANOMALIES_SQL = """
SELECT DISTINCT row_key, family, qualifier, cell_ts, reason FROM (
  SELECT *, CASE
      WHEN NOT (octet_length(row_key) = 8 OR row_key = CAST('analytics' AS BLOB)) THEN 'bad_row_key'
      WHEN family NOT IN ('post', 'analysis') THEN 'bad_family'
      WHEN (family = 'post' AND qualifier NOT IN ('author', 'score'))
        OR (family = 'analysis' AND qualifier <> 'avg_score') THEN 'bad_qualifier'
      WHEN (family = 'post' AND qualifier = 'score' AND octet_length(value) <> 4)
        OR (family = 'analysis' AND qualifier = 'avg_score' AND octet_length(value) <> 8) THEN 'bad_length'
    END AS reason
  FROM stored_cells
) WHERE reason IS NOT NULL
"""

POST_STATE_MERGE_SQL = (
    f"WITH decoded AS ({DECODED_MESSAGES_SQL}),\n"
    + """
feed_state AS (
  SELECT id, author, score FROM decoded WHERE status = 'ok'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
"""
    + _CELL_STATE
    + """
SELECT coalesce(f.id, s.id) AS id,
       CASE WHEN f.id IS NOT NULL THEN f.author ELSE s.author END AS author,
       CASE WHEN f.id IS NOT NULL THEN f.score ELSE s.score END AS score
FROM feed_state f FULL OUTER JOIN stored_state s ON f.id = s.id
"""
)

# IEEE-754 double from its 64 raw bits (normal and zero values).
_DOUBLE_OF_BITS = """
  (CASE WHEN (bits >> 63) = 1 THEN -1.0 ELSE 1.0 END)
  * CASE WHEN ((bits >> 52) & 2047) = 0 THEN 0.0
         ELSE (1.0 + CAST(bits & 4503599627370495 AS DOUBLE) / 4503599627370496.0)
              * pow(2.0, CAST(((bits >> 52) & 2047) AS DOUBLE) - 1023.0) END
"""

METRIC_MERGE_SQL = (
    f"WITH decoded AS ({DECODED_MESSAGES_SQL}),\n"
    + """
totals AS (
  SELECT batch_id, sum(CAST(score AS DOUBLE)) / count(*) AS avg_score
  FROM decoded WHERE status IN ('ok', 'no_author') GROUP BY batch_id
),
feed AS (SELECT avg_score, 'feed' AS source FROM totals ORDER BY batch_id DESC LIMIT 1),
stored AS (
  SELECT """
    + _DOUBLE_OF_BITS
    + """ AS avg_score, 'stored' AS source
  FROM (SELECT CAST('0x' || hex(arg_max(value, cell_ts)) AS UBIGINT) AS bits, count(*) AS n
        FROM stored_cells
        WHERE row_key = CAST('analytics' AS BLOB) AND family = 'analysis'
          AND qualifier = 'avg_score' AND octet_length(value) = 8)
  WHERE n > 0
)
SELECT * FROM feed
UNION ALL
SELECT * FROM stored WHERE NOT EXISTS (SELECT 1 FROM feed)
"""
)

SCORE_DRIFT_SQL = (
    f"WITH decoded AS ({DECODED_MESSAGES_SQL}),\n"
    + """
feed_state AS (
  SELECT id, score FROM decoded WHERE status = 'ok'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
"""
    + _CELL_STATE
    + """
SELECT s.id, s.score AS stored_score, f.score AS feed_score,
       CAST(f.score AS BIGINT) - CAST(s.score AS BIGINT) AS delta
FROM stored_state s JOIN feed_state f ON s.id = f.id
WHERE s.score IS DISTINCT FROM f.score
"""
)

# Stored posts whose newest message that can be read says that they are deleted.
POST_PURGE_SQL = f"""
WITH merged AS ({POST_STATE_MERGE_SQL}),
messages AS ({DECODED_MESSAGES_SQL}),
newest AS (
  SELECT id, max(seq) AS deleted_seq, arg_max(value, seq) AS value
  FROM messages WHERE status IN ('ok', 'no_author') GROUP BY id
)
SELECT id, author, score, deleted_seq FROM merged JOIN newest USING (id)
WHERE CAST(json_extract(value, '$.deleted') AS VARCHAR) = 'true'
"""
