"""Small hand-built inputs with known answers: decode statuses, averages, bytes, dialects, pages.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from driftwood.operators import cells, frequency, lists, posts
from driftwood.operators import staff as staff_ops
from driftwood.sources import delimited
from driftwood.streaming.ingest import PostStore, run_post_ingest

T0 = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)

# (seq, seconds after T0, payload); two seconds make one micro-batch, batch 2 is empty.
MESSAGES = [
    (0, 0, '{"by":"ana","descendants":2,"id":101,"kids":[201,202],"score":50,"time":1700000000,'
           '"title":"First","type":"story","url":"https://example.com/1"}'),
    (1, 0, '{"by":"bo","id":102,"score":10,"extra":true}'),
    (2, 1, '{"by":"cy","id":103}'),
    (3, 2, '{"by":"ana","id":101,"score":60}'),
    (4, 2, '{"by":"ana","id":101,"score":42}'),
    (5, 3, "null"),
    (6, 3, '{"id":104,"score":3}'),
    (7, 3, '{"by":"di","id":105'),
    (8, 3, '{"by":"ed","id":106,"score":1.5}'),
    (9, 6, "null"),
]
STATUS = ["ok", "ok", "ok", "ok", "ok", "null_doc", "no_author", "malformed", "malformed", "null_doc"]


def _messages_df(spark, rows=MESSAGES):
    data = [(s, T0 + dt.timedelta(seconds=sec), None, v) for s, sec, v in rows]
    return spark.createDataFrame(data, "seq bigint, ts timestamp, key string, value string")


def test_decode_statuses(spark):
    out = posts.decode_messages(_messages_df(spark)).orderBy("seq").collect()
    assert [r.status for r in out] == STATUS
    first = out[0]
    assert (first.id, first.author, first.kids, first.score, first.time) == (
        101, "ana", [201, 202], 50, 1700000000)
    assert out[2].score == 0 and out[2].descendants == 0
    assert out[7].id is None and out[8].score is None


def test_more_status_edges(spark):
    rows = [
        (0, 0, '{"by":"a","score":"12"}'),
        (1, 0, '{"by":1}'),
        (2, 0, '[{"by":"a"}]'),
        (3, 0, '{"by":"a","score":3000000000}'),
        (4, 0, '{"by":"a","kids":[1,3000000000]}'),
        (5, 0, '  \t '),
        (6, 0, None),
        (7, 0, '{"by":null,"id":7}'),
        (8, 0, '{"by":"a","id":9223372036854775808}'),
        (9, 0, '{"by":"a","kids":[]}'),
        (10, 0, ' {"by":"\\u00e9 ","title":" x "} '),
        (11, 0, '{"by":"a"} junk'),
        (12, 0, '{"by":"a","by":"b"}'),
    ]
    out = {r.seq: r for r in posts.decode_messages(_messages_df(spark, rows)).collect()}
    assert [out[i].status for i in range(13)] == [
        "malformed", "malformed", "malformed", "malformed", "malformed", "null_doc",
        "null_doc", "no_author", "malformed", "ok", "ok", "malformed", "ok"]
    assert out[10].author == "é " and out[10].title == " x "


def test_batch_metrics_and_state(spark):
    decoded = posts.decode_messages(_messages_df(spark))
    base = int(T0.timestamp()) // 2
    got = sorted((r.batch_id - base, r.total, r["count"])
                 for r in posts.batch_score_totals(decoded).collect())
    assert got == [(0, 60.0, 3), (1, 105.0, 3)]
    current = posts.current_avg_score(posts.batch_score_totals(decoded)).collect()
    assert len(current) == 1 and current[0].avg_score == 35.0
    state = sorted(tuple(r) for r in posts.latest_posts(decoded).select("id", "author", "score").collect())
    assert state == [(101, "ana", 42), (102, "bo", 10), (103, "cy", 0)]


def _fixture_topic():
    """A topic folder with one file per 2-second batch of MESSAGES, batch 2 empty."""
    folder = tempfile.mkdtemp(prefix="run-fixture-")
    topic = os.path.join(folder, "topic")
    os.makedirs(topic)
    schema = pa.schema([("seq", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")),
                        ("key", pa.string()), ("value", pa.string())])
    by_batch = {0: [], 1: [], 2: [], 3: []}
    for s, sec, v in MESSAGES:
        by_batch[sec // 2].append((s, T0 + dt.timedelta(seconds=sec), None, v))
    for k, rows in by_batch.items():
        path = os.path.join(topic, f"segment-{k}.parquet")
        cols = list(zip(*rows)) if rows else [[], [], [], []]
        pq.write_table(pa.Table.from_arrays([pa.array(c, t) for c, t in zip(cols, schema.types)],
                                            schema=schema), path)
        os.utime(path, (1_000_000 + k, 1_000_000 + k))
    return folder, topic


def test_processing_time_trigger(spark):
    from driftwood.streaming.ingest import start_post_ingest

    folder, topic = _fixture_topic()
    store = PostStore(spark, os.path.join(folder, "tables"), "fixture_db", "fx_timed")
    query = start_post_ingest(spark, store, topic, os.path.join(folder, "checkpoint"),
                              files_per_batch=1, processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    base = int(T0.timestamp()) // 2
    metrics = sorted((r.batch_id - base, r["count"], r.avg_score) for r in store.metrics().collect())
    assert metrics == [(0, 3, 20.0), (1, 3, 35.0)]


@pytest.mark.parametrize("snapshot_every", [0, 2])
def test_stream_matches_fixture_with_empty_batch_and_restart(spark, snapshot_every):
    folder, topic = _fixture_topic()
    store = PostStore(spark, os.path.join(folder, "tables"), "fixture_db", f"fx{snapshot_every}",
                      track_changes=True, snapshot_every=snapshot_every)
    checkpoint = os.path.join(folder, "checkpoint")

    def stop_after_first(epoch):
        if epoch == 1:
            raise RuntimeError("made-up interruption after epoch 1 was written")

    with pytest.raises(Exception):
        run_post_ingest(spark, store, topic, checkpoint, files_per_batch=1, batch_hook=stop_after_first)
    run_post_ingest(spark, store, topic, checkpoint, files_per_batch=1)
    base = int(T0.timestamp()) // 2
    metrics = sorted((r.batch_id - base, r.total, r["count"], r.avg_score) for r in store.metrics().collect())
    assert metrics == [(0, 60.0, 3, 20.0), (1, 105.0, 3, 35.0)]
    assert sorted(tuple(r) for r in store.posts().collect()) == [
        (101, "ana", 42), (102, "bo", 10), (103, "cy", 0)]
    assert sorted(r.seq for r in store.rejects().collect()) == [6, 7, 8]
    changes = sorted(tuple(r) for r in store.changes().collect())
    assert changes == [
        (0, 101, "ana", 50, None, None),
        (1, 102, "bo", 10, None, None),
        (2, 103, "cy", 0, None, None),
        (3, 101, "ana", 60, "ana", 50),
        (4, 101, "ana", 42, "ana", 60),
    ]


def test_cell_bytes(spark):
    state = spark.createDataFrame([(101, "ana", 42), (7, "x", -2)], "id bigint, author string, score int")
    avg = spark.createDataFrame([(35.0,)], "avg_score double")
    rows = {(bytes(r.row_key).hex().upper(), r.qualifier): bytes(r.value).hex().upper()
            for r in cells.export_cells(state, avg).collect()}
    assert rows[("0000000000000065", "author")] == "616E61"
    assert rows[("0000000000000065", "score")] == "0000002A"
    assert rows[("0000000000000007", "score")] == "FFFFFFFE"
    assert rows[("616E616C7974696373", "avg_score")] == "4041800000000000"
    # Read back what was written.
    exported = cells.export_cells(state, avg).withColumn(
        "cell_ts", F.lit(dt.datetime(2026, 1, 1)).cast("timestamp"))
    decoded = sorted(tuple(r) for r in cells.decode_post_cells(exported).collect())
    assert decoded == [(7, "x", -2), (101, "ana", 42)]
    assert cells.stored_avg_score(exported).collect()[0].avg_score == 35.0


STAFF_TEXT = [
    "Index,User_Id,First_Name,Last_Name,Sex,Email,Phone,Date_of_birth,Job_Title",
    "1,u1,Ana,Ash,Female,u1@example.com,555-0101,1990-01-01,Analyst",
    "2,u2,Bo,Birch,Male,u2@example.com,555-0102,1985-02-02,Analyst",
    '3,u3,Ana,Cedar,Female,u3@example.com,555-0103,1970-03-03,"Engineer, civil"',
    '4,u4,Cy,Dale,Male,u4@example.com,555-0104,1999-04-04,"Engineer, mining"',
    "5,u5,Bo,Elm,,u5@example.com,555-0105,unknown,Baker",
    "6,u6,Ana,Fir,\\N,u6@example.com,555-0106,1960-06-06,Analyst,extra",
    "x,u7,Di",
]


def _staff_lines(spark):
    rows = [("staff.csv", i + 1, line) for i, line in enumerate(STAFF_TEXT)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def test_staff_dialects(spark):
    lines = _staff_lines(spark)
    plain = delimited.parse_plain(lines)
    quoted = delimited.parse_quoted(lines)
    assert plain.count() == 8 and quoted.count() == 7
    assert plain.where(F.col("Index").isNull()).count() == 2
    assert quoted.where(F.col("Index").isNull()).count() == 1
    sex_plain = {r.Sex: r.Count for r in frequency.count_by(plain, "Sex").collect()}
    assert sex_plain == {"Female": 2, "Male": 2, None: 2, "": 1, "Sex": 1}
    sex_quoted = {r.Sex: r.Count for r in frequency.count_by(quoted, "Sex").collect()}
    assert sex_quoted == {"Female": 2, "Male": 2, None: 2, "\\N": 1}
    top_plain = [tuple(r) for r in frequency.top_values(plain, "Job_Title", 3).collect()]
    assert top_plain == [(1, "Analyst", 3), (2, '"Engineer', 2), (3, "Baker", 1)]
    top_quoted = [tuple(r) for r in frequency.top_values(quoted, "Job_Title", 3).collect()]
    assert top_quoted == [(1, "Analyst", 3), (2, "Baker", 1), (3, "Engineer, civil", 1)]
    repeated = [tuple(r) for r in frequency.repeated_values_ranked(plain, "First_Name").orderBy("position").collect()]
    assert repeated == [(1, "Ana", 3), (2, "Bo", 2)]


def test_staff_report_layout(spark):
    plain = delimited.parse_plain(_staff_lines(spark))
    report = staff_ops.report_lines(
        plain.where(F.col("User_Id") == "u7").select("Index", "User_Id"),
        frequency.count_by(plain, "Sex"),
        frequency.top_values(plain, "Job_Title", 3),
        frequency.repeated_values_ranked(plain, "First_Name"),
    )
    lines = {(r.section, r.line) for r in report.collect()}
    assert (1, "Index: 0, User Id: u7") in lines
    assert (2, "Sex: null, Count: 2") in lines
    assert (3, "Job Title: Analyst, Count: 3") in lines
    assert (4, "First Name: Ana, Count: 3") in lines


@pytest.mark.parametrize(
    "n,wrap,starts",
    [
        (250, "head", [0, 100, 200, 0, 0]),
        (250, "cycle", [0, 100, 200, 0, 100]),
        (200, "head", [0, 100, 0, 0, 0]),
        (3, "head", [0, 0, 0, 0, 0]),
    ],
)
def test_page_bounds(spark, n, wrap, starts):
    body = "[" + ", ".join(str(1000 + i) for i in range(n)) + "]"
    rows = [(p, "p1", T0, body) for p in range(5)]
    snaps = spark.createDataFrame(rows, "poll bigint, producer string, ts timestamp, body string")
    bounds = lists.page_bounds(lists.valid_polls(snaps), wrap).orderBy("poll").collect()
    assert [r.page_start for r in bounds] == starts
    assert [r.page_end for r in bounds] == [min(s + 100, n) for s in starts]


def test_empty_and_bad_lists(spark):
    rows = [(0, "p", T0, "[ ]"), (1, "p", T0, None), (2, "p", T0, "[1, 2"), (3, "p", T0, "[1, 1.5]"),
            (4, "p", T0, '[1, "2"]'), (5, "p", T0, "[\n 5,\n 6\n]"), (5, "p", T0, "[\n 5,\n 6\n]"),
            (6, "p", T0, "[1, 2] x")]
    snaps = spark.createDataFrame(rows, "poll bigint, producer string, ts timestamp, body string")
    check = {r.poll: (r.status, r.ids, r.deliveries) for r in lists.snapshot_parse_check(snaps).collect()}
    assert check == {0: ("empty", 0, 1), 1: ("null_body", 0, 1), 2: ("malformed", 0, 1),
                     3: ("malformed", 0, 1), 4: ("malformed", 0, 1), 5: ("ok", 2, 2),
                     6: ("malformed", 0, 1)}
    assert lists.page_positions(lists.valid_polls(snaps)).count() == 2


def test_stage_files_load_twice_and_text_staging(spark):
    from driftwood.plans.staff import create_staff_table, load_staff_lines

    folder = tempfile.mkdtemp(prefix="run-staff-")
    staged = os.path.join(folder, "staged")
    os.makedirs(staged)
    with open(os.path.join(staged, "a.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(STAFF_TEXT) + "\n")
    with open(os.path.join(staged, "b.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("7,u8,Ed,Gum,Male,e@x.example,555,2000-01-01,Baker\r\n\n9,u9")
    lines = delimited.stage_text_files(spark, staged)
    got = sorted((r.file, r.line_no, r.line) for r in lines.collect())
    assert [g for g in got if g[0] == "b.csv"] == [
        ("b.csv", 1, "7,u8,Ed,Gum,Male,e@x.example,555,2000-01-01,Baker\r"),
        ("b.csv", 2, ""),
        ("b.csv", 3, "9,u9"),
    ]
    assert [g[2] for g in got if g[0] == "a.csv"] == STAFF_TEXT

    name = create_staff_table(spark, "fixture_staff", "employee", os.path.join(folder, "table"))
    load_staff_lines(spark, lines, name)
    assert spark.table(name).count() == 11
    load_staff_lines(spark, lines, name)
    assert spark.table(name).count() == 22
    assert sorted(os.listdir(staged)) == ["a.csv", "b.csv"]

    raw = delimited.create_text_staging(spark, "fixture_staff", "raw_lines", staged)
    assert spark.table(raw).count() == 11
    assert spark.table("raw_lines_typed").where(F.col("Sex") == "Female").count() == 2
