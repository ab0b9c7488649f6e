"""DuckDB reference SQL for the message-topic queries.

Each constant is a self-contained query over a view named ``feed_messages``
(seq, ts, key, value). They restate the decode rule with DuckDB's own JSON
functions, so a test comparing them with the Spark jobs checks the decoder too.
"""

# The decode rule: status, batch id and the nine typed fields of every message.
DECODED_MESSAGES_SQL = r"""
SELECT seq, ts, value,
       CAST(floor(epoch(ts) / 2) AS BIGINT) AS batch_id,
       status,
       CASE WHEN usable THEN coalesce(TRY_CAST(json_extract_string(value, '$.id') AS BIGINT), 0) END AS id,
       CASE WHEN usable THEN json_extract_string(value, '$.by') END AS author,
       CASE WHEN usable THEN coalesce(TRY_CAST(json_extract_string(value, '$.descendants') AS INTEGER), 0) END AS descendants,
       CASE WHEN usable THEN CAST(json_extract(value, '$.kids') AS INTEGER[]) END AS kids,
       CASE WHEN usable THEN coalesce(TRY_CAST(json_extract_string(value, '$.score') AS INTEGER), 0) END AS score,
       CASE WHEN usable THEN coalesce(TRY_CAST(json_extract_string(value, '$.time') AS BIGINT), 0) END AS time,
       CASE WHEN usable THEN json_extract_string(value, '$.title') END AS title,
       CASE WHEN usable THEN json_extract_string(value, '$.type') END AS type,
       CASE WHEN usable THEN json_extract_string(value, '$.url') END AS url
FROM (
  SELECT *, status IN ('ok', 'no_author') AS usable
  FROM (
    SELECT seq, ts, value,
      CASE
        WHEN value IS NULL OR regexp_matches(value, '^[ \t\n\r\f\v]*(null)?[ \t\n\r\f\v]*$') THEN 'null_doc'
        WHEN NOT coalesce(json_valid(value), false) THEN 'malformed'
        WHEN json_type(value) <> 'OBJECT' THEN 'malformed'
        WHEN coalesce(json_type(value, '$.by'), 'NULL') NOT IN ('VARCHAR', 'NULL')
          OR coalesce(json_type(value, '$.title'), 'NULL') NOT IN ('VARCHAR', 'NULL')
          OR coalesce(json_type(value, '$.type'), 'NULL') NOT IN ('VARCHAR', 'NULL')
          OR coalesce(json_type(value, '$.url'), 'NULL') NOT IN ('VARCHAR', 'NULL') THEN 'malformed'
        WHEN NOT (coalesce(json_type(value, '$.id'), 'NULL') = 'NULL'
                  OR (json_type(value, '$.id') IN ('UBIGINT', 'BIGINT')
                      AND TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) IS NOT NULL))
          OR NOT (coalesce(json_type(value, '$.time'), 'NULL') = 'NULL'
                  OR (json_type(value, '$.time') IN ('UBIGINT', 'BIGINT')
                      AND TRY_CAST(json_extract_string(value, '$.time') AS BIGINT) IS NOT NULL))
          OR NOT (coalesce(json_type(value, '$.score'), 'NULL') = 'NULL'
                  OR (json_type(value, '$.score') IN ('UBIGINT', 'BIGINT')
                      AND TRY_CAST(json_extract_string(value, '$.score') AS INTEGER) IS NOT NULL))
          OR NOT (coalesce(json_type(value, '$.descendants'), 'NULL') = 'NULL'
                  OR (json_type(value, '$.descendants') IN ('UBIGINT', 'BIGINT')
                      AND TRY_CAST(json_extract_string(value, '$.descendants') AS INTEGER) IS NOT NULL))
          THEN 'malformed'
        WHEN NOT (coalesce(json_type(value, '$.kids'), 'NULL') = 'NULL'
                  OR (json_type(value, '$.kids') = 'ARRAY'
                      AND coalesce(list_bool_and(list_transform(json_extract(value, '$.kids[*]'),
                            lambda x: json_type(x) = 'NULL'
                                 OR (json_type(x) IN ('UBIGINT', 'BIGINT')
                                     AND TRY_CAST(CAST(x AS VARCHAR) AS INTEGER) IS NOT NULL))), true)))
          THEN 'malformed'
        WHEN coalesce(json_type(value, '$.by'), 'NULL') = 'NULL' THEN 'no_author'
        ELSE 'ok'
      END AS status
    FROM feed_messages
  ) s
) u
"""

_WITH = f"WITH decoded AS ({DECODED_MESSAGES_SQL})\n"

_WITH_STATE = f"WITH decoded AS ({DECODED_MESSAGES_SQL}),\nstate AS (\n" + """
SELECT id, author, score, seq, type, time, url FROM decoded WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
"""

_WITH_TOTALS = _WITH.rstrip("\n") + """,
totals AS (
  SELECT batch_id, sum(CAST(score AS DOUBLE)) AS total, count(*) AS count
  FROM decoded WHERE status IN ('ok', 'no_author') GROUP BY batch_id
)
"""

DECODE_POSTS_SQL = _WITH + """
SELECT seq, batch_id, status, id, author, descendants, kids, score, time, title, type, url FROM decoded
"""

STATUS_COUNTS_SQL = _WITH + "SELECT status, count(*) AS messages FROM decoded GROUP BY status"

BATCH_STATUS_COUNTS_SQL = _WITH + """
SELECT batch_id, status, count(*) AS messages FROM decoded GROUP BY batch_id, status
"""

POST_LATEST_STATE_SQL = _WITH_STATE + "SELECT id, author, score, seq FROM state"

POST_REJECTS_SQL = _WITH + """
SELECT seq, ts, status, value FROM decoded WHERE status IN ('malformed', 'no_author')
"""

BATCH_SCORE_TOTALS_SQL = _WITH_TOTALS + "SELECT batch_id, total, count FROM totals"

BATCH_AVG_SCORE_SQL = _WITH_TOTALS + "SELECT batch_id, total / count AS avg_score FROM totals"

CURRENT_AVG_SCORE_SQL = _WITH_TOTALS + """
SELECT batch_id, total / count AS avg_score FROM totals ORDER BY batch_id DESC LIMIT 1
"""

RUNNING_AVG_SCORE_SQL = _WITH_TOTALS + """
SELECT batch_id,
       CAST(sum(count) OVER w AS BIGINT) AS messages,
       sum(total) OVER w / sum(count) OVER w AS avg_score
FROM totals
WINDOW w AS (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

BATCH_DISTINCT_POSTS_SQL = _WITH + """
SELECT batch_id, sum(n)::BIGINT AS messages, count(*) AS distinct_ids, max(n) AS max_repeats
FROM (SELECT batch_id, id, count(*) AS n FROM decoded
      WHERE status IN ('ok', 'no_author') GROUP BY batch_id, id)
GROUP BY batch_id
"""

HOURLY_MESSAGE_COUNTS_SQL = _WITH + """
SELECT date_trunc('hour', ts) AS hour,
       count(*) AS messages,
       count(*) FILTER (WHERE status = 'ok') AS ok_messages,
       count(DISTINCT CASE WHEN status IN ('ok', 'no_author') THEN id END) AS distinct_ids
FROM decoded GROUP BY 1
"""

AUTHOR_ACTIVITY_SQL = _WITH + """
SELECT author, count(*) AS messages, count(DISTINCT id) AS posts, min(ts) AS first_ts, max(ts) AS last_ts
FROM decoded WHERE status = 'ok' GROUP BY author
"""

HOT_POST_PER_DAY_SQL = _WITH + """
SELECT day, id, messages, messages / sum(messages) OVER (PARTITION BY day) AS share
FROM (SELECT CAST(ts AS DATE) AS day, id, count(*) AS messages FROM decoded
      WHERE status IN ('ok', 'no_author') GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY day ORDER BY messages DESC, id) = 1
"""

SCORE_HISTORY_SQL = _WITH + """
SELECT id, count(*) AS messages, arg_min(score, seq) AS first_score, arg_max(score, seq) AS last_score,
       min(score) AS min_score, max(score) AS max_score
FROM decoded WHERE status IN ('ok', 'no_author') GROUP BY id
"""

SCORE_DELTAS_SQL = _WITH + """
SELECT seq, id, score, prev_score, score - prev_score AS delta
FROM (SELECT seq, id, score, lag(score) OVER (PARTITION BY id ORDER BY seq) AS prev_score
      FROM decoded WHERE status IN ('ok', 'no_author'))
"""

POST_CHANGE_LOG_SQL = _WITH + """
SELECT seq, id, author, score, prev_author, prev_score
FROM (SELECT seq, id, author, score,
             lag(author) OVER (PARTITION BY id ORDER BY seq) AS prev_author,
             lag(score) OVER (PARTITION BY id ORDER BY seq) AS prev_score,
             row_number() OVER (PARTITION BY id ORDER BY seq) AS k
      FROM decoded WHERE status = 'ok')
WHERE k = 1 OR author <> prev_author OR score <> prev_score
"""

TOP_POSTS_BY_SCORE_SQL = _WITH_STATE + """
SELECT CAST(row_number() OVER (ORDER BY score DESC, id) AS INTEGER) AS rank, id, author, score
FROM state ORDER BY score DESC, id LIMIT 10
"""

TOP_AUTHORS_SQL = _WITH_STATE + """
SELECT CAST(row_number() OVER (ORDER BY posts DESC, author NULLS LAST) AS INTEGER) AS rank,
       author, posts, total_score
FROM (SELECT author, count(*) AS posts, CAST(sum(score) AS BIGINT) AS total_score FROM state GROUP BY author)
ORDER BY posts DESC, author NULLS LAST LIMIT 10
"""

POST_TYPE_COUNTS_SQL = _WITH_STATE + "SELECT type, count(*) AS posts FROM state GROUP BY type"

POSTS_CREATED_PER_DAY_SQL = _WITH_STATE + """
SELECT CAST(to_timestamp(time) AS DATE) AS day, count(*) AS posts FROM state GROUP BY 1
"""

URL_HOST_COUNTS_SQL = _WITH_STATE + """
SELECT CASE WHEN strpos(url, '://') > 0
            THEN lower(regexp_extract(substr(url, strpos(url, '://') + 3), '^([^/?#:]*)', 1)) END AS host,
       count(*) AS posts
FROM state GROUP BY 1
"""

DUPLICATE_PAYLOADS_SQL = """
SELECT value, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM feed_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""

APPROX_DISTINCT_AUTHORS_EXACT_SQL = _WITH + """
SELECT CAST(ts AS DATE) AS day, CAST(count(DISTINCT author) AS DOUBLE) AS authors
FROM decoded WHERE status = 'ok' GROUP BY 1
"""

MESSAGE_ARCHIVE_SQL = """
SELECT seq, ts, CAST(ts AS DATE) AS day, key, value FROM feed_messages
"""

# The posts table the ingest stream leaves behind: the latest ok message per id.
POST_STREAM_INGEST_SQL = _WITH_STATE + "SELECT id, author, score FROM state"

# The metrics table the ingest stream leaves behind, however often it was restarted.
POST_STREAM_RESTART_SQL = _WITH_TOTALS + """
SELECT batch_id, total, count, total / count AS avg_score FROM totals
"""

STREAM_HOURLY_STATUS_COUNTS_SQL = _WITH + """
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       status, count(*) AS messages
FROM decoded GROUP BY ALL
"""

REJECT_SUMMARY_DAILY_SQL = _WITH + """
SELECT CAST(ts AS DATE) AS day, status, count(*) AS messages, count(DISTINCT id) AS posts
FROM decoded WHERE status IN ('malformed', 'no_author') GROUP BY 1, 2
"""

BACKLOG_DRAIN_SQL = _WITH + """
, parts AS (SELECT *, (seq - min(seq) OVER ()) // 1000000 AS batch, max(seq) OVER () AS newest FROM decoded)
SELECT batch, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS messages,
       avg(CAST(score AS DOUBLE)) FILTER (WHERE status IN ('ok', 'no_author')) AS avg_score,
       any_value(newest) - max(seq) AS lag
FROM parts GROUP BY batch
"""

# One version of the posts table for each day with an ok message, against the version before.
STORE_COMPACTION_SQL = _WITH + """
, changes AS (SELECT CAST(ts AS DATE) AS day, id, author, score, seq FROM decoded WHERE status = 'ok'),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM (SELECT DISTINCT day FROM changes)),
versions AS (
  SELECT d.day, c.id, arg_max(c.author, c.seq) AS author, arg_max(c.score, c.seq) AS score
  FROM days d JOIN changes c ON c.day <= d.day GROUP BY ALL
)
SELECT v.day, count(*) AS posts, count(*) FILTER (WHERE p.id IS NULL) AS added,
       count(*) FILTER (WHERE p.author <> v.author OR p.score <> v.score) AS changed,
       CAST(sum(v.score) AS BIGINT) AS total_score
FROM versions v JOIN days d ON d.day = v.day LEFT JOIN versions p ON p.day = d.before AND p.id = v.id
GROUP BY v.day
"""

TOPIC_WIDEN_SQL = _WITH + """
, dealt AS (
  SELECT CASE WHEN status IN ('ok', 'no_author') THEN CAST(((id % 8) + 8) % 8 AS INTEGER) ELSE 0 END AS partition,
         CASE WHEN status IN ('ok', 'no_author') THEN CAST(id AS VARCHAR) END AS key, seq, ts, value
  FROM decoded
)
SELECT partition, row_number() OVER (PARTITION BY partition ORDER BY seq) - 1 AS "offset", key, seq, ts, value FROM dealt
"""

# The ten greatest gains of each hour; a gain is against the post's hour before or its first score.
TRENDING_POSTS_SQL = _WITH + """
, counted AS (
  SELECT date_trunc('hour', ts) AS hour, id, seq, score, author, title FROM decoded
  WHERE status = 'ok' AND coalesce(json_type(value, '$.id'), 'NULL') <> 'NULL' AND coalesce(json_type(value, '$.score'), 'NULL') <> 'NULL'
),
hours AS (
  SELECT hour, id, arg_min(score, seq) AS first, arg_max({'score': score, 'author': author, 'title': title}, seq) AS last
  FROM counted GROUP BY ALL
),
gains AS (
  SELECT hour, id, last, CAST(last.score AS BIGINT) - coalesce(lag(last.score) OVER (PARTITION BY id ORDER BY hour), first) AS gain
  FROM hours
)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY gain DESC, id) AS INTEGER) AS rank, id, gain,
       last.score AS score, last.author AS author, last.title AS title
FROM gains WHERE gain > 0
QUALIFY rank <= 10
"""
