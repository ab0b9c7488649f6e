"""DuckDB reference SQL for the ranked-list queries (views ``list_snapshots``, ``item_docs``)."""

from driftwood.plans.feed_sql import DECODED_MESSAGES_SQL

# Distinct polls with the parsed id list (NULL when the body is not a JSON array of 64-bit ints).
PARSED_POLLS_SQL = r"""
SELECT producer, poll, ts, body, deliveries,
       CASE WHEN body IS NOT NULL AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'
                 AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                       lambda x: json_type(x) IN ('UBIGINT', 'BIGINT')
                                 AND TRY_CAST(CAST(x AS VARCHAR) AS BIGINT) IS NOT NULL)), true)
            THEN CAST(json_extract(body, '$') AS BIGINT[]) END AS ids
FROM (SELECT producer, poll, any_value(ts) AS ts, any_value(body) AS body, count(*) AS deliveries
      FROM list_snapshots GROUP BY producer, poll)
"""

_WITH = f"WITH parsed AS ({PARSED_POLLS_SQL}),\n" + """
valid AS (SELECT *, len(ids) AS n FROM parsed WHERE ids IS NOT NULL),
ranked AS (
  SELECT producer, poll, ts, CAST(i - 1 AS INTEGER) AS rank, ids[i] AS id
  FROM (SELECT producer, poll, ts, ids, generate_subscripts(ids, 1) AS i FROM valid)
),
pages AS (
  SELECT producer, poll, n, page_start, least(page_start + 100, n) AS page_end
  FROM (SELECT producer, poll, n,
               CASE WHEN 100 * poll < n THEN 100 * poll ELSE 0 END AS page_start
        FROM valid WHERE n > 0)
),
positions AS (
  SELECT r.producer, r.poll, r.rank, r.id
  FROM ranked r JOIN pages p USING (producer, poll)
  WHERE r.rank >= p.page_start AND r.rank < p.page_end
)
"""

RANKED_IDS_SQL = _WITH + "SELECT producer, poll, ts, rank, id FROM ranked"

SNAPSHOT_PARSE_CHECK_SQL = f"WITH parsed AS ({PARSED_POLLS_SQL})\n" + """
SELECT producer, poll, status,
       CASE WHEN status = 'ok' THEN len(ids) ELSE 0 END::BIGINT AS ids,
       CASE WHEN status = 'ok' THEN len(list_distinct(ids)) ELSE 0 END::BIGINT AS distinct_ids,
       deliveries
FROM (SELECT *, CASE WHEN body IS NULL THEN 'null_body' WHEN ids IS NULL THEN 'malformed'
                     WHEN len(ids) = 0 THEN 'empty' ELSE 'ok' END AS status FROM parsed)
"""

PAGE_SELECT_SQL = _WITH + """
SELECT producer, poll, CAST(n AS INTEGER) AS list_len, CAST(page_start AS INTEGER) AS page_start,
       CAST(page_end AS INTEGER) AS page_end
FROM pages
"""

PAGE_SELECT_CYCLE_SQL = _WITH + """
SELECT producer, poll, CAST(n AS INTEGER) AS list_len, CAST(page_start AS INTEGER) AS page_start,
       CAST(least(page_start + 100, n) AS INTEGER) AS page_end
FROM (SELECT producer, poll, n, (poll % CAST(ceil(n / 100.0) AS BIGINT)) * 100 AS page_start
      FROM valid WHERE n > 0)
"""

ITEM_LOOKUP_SQL = _WITH + """
SELECT p.producer, p.poll, p.rank, p.id, d.body
FROM positions p LEFT JOIN item_docs d ON p.id = d.id
"""

ITEM_URLS_SQL = _WITH + """
SELECT producer, poll, rank, id, 'https://api.example/v0/item/' || CAST(id AS VARCHAR) || '.json?print=pretty' AS url
FROM positions
"""

MISSING_ITEMS_SQL = _WITH + """
SELECT id, count(DISTINCT (producer, poll)) AS polls, CAST(min(rank) AS INTEGER) AS best_rank
FROM ranked WHERE id NOT IN (SELECT id FROM item_docs) GROUP BY id
"""

RANK_HISTORY_SQL = _WITH + """
SELECT id, count(DISTINCT (producer, poll)) AS polls, CAST(min(rank) AS INTEGER) AS best_rank,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ranked GROUP BY id
"""

LIST_CHURN_SQL = _WITH + """
SELECT producer, poll, prev_poll,
       CAST(len(list_filter(list_distinct(ids), lambda x: NOT list_contains(prev_ids, x))) AS BIGINT) AS entered,
       CAST(len(list_filter(list_distinct(prev_ids), lambda x: NOT list_contains(ids, x))) AS BIGINT) AS "left"
FROM (SELECT producer, poll, ids,
             lag(poll) OVER w AS prev_poll, lag(ids) OVER w AS prev_ids
      FROM valid WINDOW w AS (PARTITION BY producer ORDER BY poll))
WHERE prev_poll IS NOT NULL
"""

POLL_GAPS_SQL = """
SELECT producer, min(poll) AS first_poll, max(poll) AS last_poll, count(DISTINCT poll) AS polls,
       max(poll) - min(poll) + 1 - count(DISTINCT poll) AS missing,
       count(*) - count(DISTINCT poll) AS repeated
FROM list_snapshots GROUP BY producer
"""

POLL_PAGE_COVERAGE_SQL = _WITH + """
SELECT p.producer, p.poll, CAST(count(*) AS INTEGER) AS page_ids,
       CAST(count(d.id) AS INTEGER) AS found, CAST(count(*) - count(d.id) AS INTEGER) AS missing
FROM positions p LEFT JOIN (SELECT id FROM item_docs WHERE body IS NOT NULL) d ON p.id = d.id
GROUP BY p.producer, p.poll
"""

FEED_PUBLISH_JOB_SQL = _WITH + r"""
SELECT p.producer, p.poll, p.rank, p.id, regexp_replace(d.body, '[\r\n]', '', 'g') AS value
FROM positions p JOIN item_docs d ON p.id = d.id
WHERE d.body IS NOT NULL
"""

RANK_VS_SCORE_SQL = f"WITH parsed AS ({PARSED_POLLS_SQL}),\n" + f"decoded AS ({DECODED_MESSAGES_SQL}),\n" + """
ranked AS (
  SELECT producer, poll, ts, CAST(i - 1 AS INTEGER) AS rank, ids[i] AS id
  FROM (SELECT producer, poll, ts, ids, generate_subscripts(ids, 1) AS i FROM parsed WHERE ids IS NOT NULL)
),
stored AS (
  SELECT r.producer, r.poll, r.rank, r.id, arg_max(m.score, m.seq) AS score
  FROM ranked r LEFT JOIN decoded m ON m.status = 'ok' AND m.id = r.id AND m.ts <= r.ts
  GROUP BY ALL
)
SELECT *, CASE WHEN score IS NOT NULL THEN CAST(rank() OVER (PARTITION BY producer, poll ORDER BY score DESC NULLS LAST) - 1 AS INTEGER) END AS score_rank
FROM stored
"""
