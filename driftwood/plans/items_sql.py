"""DuckDB reference SQL for the item-document queries (view ``item_docs``)."""

# Items: rows whose body is one JSON object, with the fields the tree queries read.
ITEMS_SQL = r"""
SELECT id,
       json_extract_string(body, '$.type') AS type,
       coalesce(CAST(json_extract(body, '$.deleted') AS VARCHAR) = 'true', false) AS deleted,
       TRY_CAST(json_extract_string(body, '$.parent') AS BIGINT) AS parent,
       TRY_CAST(json_extract(body, '$.kids') AS BIGINT[]) AS kids,
       coalesce(TRY_CAST(json_extract_string(body, '$.descendants') AS BIGINT), 0) AS descendants
FROM item_docs
WHERE body IS NOT NULL AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
"""

_WITH = f"WITH RECURSIVE items AS ({ITEMS_SQL}),\n" + """
edges AS (
  SELECT DISTINCT src, dst FROM (SELECT id AS src, unnest(kids) AS dst FROM items) WHERE dst IS NOT NULL
),
reach AS (
  SELECT id AS story_id, id AS node, 0 AS depth FROM items WHERE type = 'story'
  UNION
  SELECT r.story_id, e.dst, r.depth + 1 FROM reach r JOIN edges e ON e.src = r.node
  WHERE r.depth < (SELECT count(*) FROM items)
),
sizes AS (
  SELECT s.id AS story_id,
         CAST(count(DISTINCT d.node) FILTER (WHERE d.node <> s.id) AS BIGINT) AS thread_size,
         CAST(coalesce(max(d.depth) FILTER (WHERE d.node <> s.id), 0) AS INTEGER) AS max_depth
  FROM items s
  LEFT JOIN (SELECT story_id, node, min(depth) AS depth FROM reach GROUP BY ALL) d ON d.story_id = s.id
  WHERE s.type = 'story'
  GROUP BY s.id
)
"""

FLATTEN_ITEM_DOCS_SQL = r"""
SELECT id, regexp_replace(body, '[\r\n]', '', 'g') AS value FROM item_docs
"""

ITEM_TYPE_COUNTS_SQL = f"WITH items AS ({ITEMS_SQL})\n" + """
SELECT type, count(*) AS items, count(*) FILTER (WHERE deleted) AS deleted FROM items GROUP BY type
"""

THREAD_SIZES_SQL = _WITH + "SELECT story_id, thread_size, max_depth FROM sizes"

DESCENDANTS_MISMATCH_SQL = _WITH + """
SELECT i.id AS story_id, i.descendants, s.thread_size
FROM items i JOIN sizes s ON s.story_id = i.id
WHERE i.type = 'story' AND i.descendants <> s.thread_size
"""

COMMENT_ROOTS_SQL = f"WITH RECURSIVE items AS ({ITEMS_SQL}),\n" + """
walk AS (
  SELECT id, id AS cur, 0 AS steps, [id] AS path FROM items WHERE type = 'comment'
  UNION ALL
  SELECT w.id, i.parent, w.steps + 1, list_append(w.path, i.parent)
  FROM walk w JOIN items i ON i.id = w.cur
  WHERE i.parent IS NOT NULL AND NOT list_contains(w.path, i.parent)
),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY id ORDER BY steps DESC) = 1)
SELECT l.id,
       CASE WHEN c.id IS NOT NULL AND c.parent IS NULL THEN l.cur END AS root_id,
       CASE WHEN c.id IS NOT NULL AND c.parent IS NULL THEN CAST(l.steps AS INTEGER) END AS depth,
       CASE WHEN c.id IS NULL THEN 'broken' WHEN c.parent IS NULL THEN 'ok' ELSE 'cycle' END AS status
FROM last l LEFT JOIN items c ON c.id = l.cur
"""

ORPHAN_COMMENTS_SQL = f"WITH items AS ({ITEMS_SQL})\n" + """
SELECT id, parent, reason FROM (
  SELECT c.id, c.parent,
         CASE WHEN c.parent IS NULL THEN 'no_parent'
              WHEN p.id IS NULL THEN 'parent_missing'
              WHEN NOT coalesce(list_contains(p.kids, c.id), false) THEN 'not_listed' END AS reason
  FROM items c LEFT JOIN items p ON p.id = c.parent
  WHERE c.type = 'comment'
) WHERE reason IS NOT NULL
"""
