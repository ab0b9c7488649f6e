"""Jobs over whole tables, on a few rows made up for the tests with the answers written out."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
import support
from pyspark.sql import functions as F

from driftwood.operators import cells, influence, items, posts, ranking, staff
from driftwood.plans.items import parsed_items

START = dt.datetime(2026, 3, 2)


def topic(spark, *documents):
    rows = [(seq, START + dt.timedelta(minutes=seq), None, d if d is None or isinstance(d, str) else json.dumps(d)) for seq, d in enumerate(documents)]
    return spark.createDataFrame(rows, "seq long, ts timestamp, key string, value string").repartition(3)


def test_widened_topic(spark):
    messages = topic(spark, {"by": "a", "id": 5}, {"id": -3}, "broken", {"by": "a", "id": 5}, None, {"by": "b", "id": 2}, {"by": "b"})
    found = {r.seq: (r.partition, r.offset, r.key) for r in posts.widened_topic(messages, 4).collect()}
    assert found == {0: (1, 0, "5"), 1: (1, 1, "-3"), 2: (0, 0, None), 3: (1, 2, "5"), 4: (0, 1, None), 5: (2, 0, "2"), 6: (0, 2, "0")}


def test_purge_removes_nothing_the_second_time(spark):
    gone = {"by": "a", "deleted": True}
    messages = topic(spark, gone | {"id": 1}, gone | {"id": 2}, {"by": "a", "id": 2}, {"id": 3, "deleted": True}, {"by": "a", "id": 4, "deleted": "true"}, gone | {"id": 9})
    deleted = posts.deleted_posts(messages)
    stored = spark.createDataFrame([(k, None if k == 3 else "a", k) for k in range(1, 6)], "id long, author string, score int")
    kept, removed = cells.purge_posts(stored, deleted)
    assert sorted(tuple(r) for r in removed.collect()) == [(1, "a", 1, 0), (3, None, 3, 3)]
    assert sorted(r.id for r in kept.collect()) == [2, 4, 5] and cells.purge_posts(kept, deleted)[1].count() == 0


def test_scores_at_the_time_of_a_poll(spark):
    def at(hours):
        return START + dt.timedelta(hours=hours)

    messages = spark.createDataFrame(
        [(1, 7, at(0), 10), (2, 7, at(3), 30), (3, 8, at(3), 30), (4, 7, at(9), 99), (6, 9, at(1), 5), (5, 9, at(2), 50)], "seq long, id long, ts timestamp, score int")
    polls = {0: at(5), 1: at(2), 2: at(-1)}  # the later poll has the earlier time
    positions = [("p", poll, ts, rank, post) for poll, ts in polls.items() for rank, post in enumerate([9, 7, 8, 7, 6])]
    rows = ranking.rank_vs_score(spark.createDataFrame(positions, "producer string, poll long, ts timestamp, rank int, id long"), messages)
    found = {p: [(r.score, r.score_rank) for r in rows.orderBy("rank").collect() if r.poll == p] for p in polls}
    assert found == {0: [(5, 3), (30, 0), (30, 0), (30, 0), (None, None)], 1: [(5, 2), (10, 0), (None, None), (10, 0), (None, None)], 2: [(None, None)] * 5}


@pytest.mark.parametrize("text, day", [
    ("2024-02-29", dt.date(2024, 2, 29)), ("2023-02-29", None), ("29/02/2024", dt.date(2024, 2, 29)), ("02/29/2024", None),
    ("2024-2-9", None), ("2024-02-29x", None), ("29/02/2024\n", None), (None, None)])
def test_calendar_dates(spark, text, day):
    assert spark.createDataFrame([(text,)], "t string").select(staff.calendar_date(F.col("t"))).first()[0] == day


def test_clean_staff_records(spark):
    lines = [
        ("b", 2, "1, u1 ,Ann,,F ,a@x,1,01/02/1990,\"Cook, head\""), ("a", 9, "1,u1,Old,Name,M,a@x,1,1990-02-01,Cook"), ("b", 1, "7,u1,Early,,,,,,"),
        ("b", 3, "2,u2,Short"), ("b", 4, "3, \\N ,No,Id,,,,,"), ("b", 5, ""), ("b", 6, "4,U1,Other,,m,,,1990-13-01,"), ("b", 7, "5,u5,a,b,c,d,e,f,g,h")]
    checked = staff.checked_records(spark.createDataFrame(lines, "file string, line_no long, line string"))
    assert {(r.line_no, r.reason) for r in checked.where("reason is not null").collect()} == {(3, "wrong_fields"), (4, "no_user_id"), (7, "wrong_fields")}
    assert sorted(tuple(r) for r in staff.latest_records(checked.where("reason is null")).collect()) == [
        ("U1", "Other", None, "m", None, None, None, None), ("u1", "Ann", None, "f", "a@x", "1", dt.date(1990, 2, 1), "Cook, head")]


def dense_influence(rows):
    """The same by one dense matrix: {author: (replies, influence)}."""
    author_of = {r.id: r.author for r in rows if r.author is not None}
    names = sorted(set(author_of.values()))
    number, n = {a: k for k, a in enumerate(names)}, len(names)
    w = np.zeros((n, n))
    for r in rows:
        if r.type == "comment" and r.author is not None and author_of.get(r.parent, r.author) != r.author:
            w[number[r.author], number[author_of[r.parent]]] += 1
    given = w.sum(1, keepdims=True)
    passed = np.where(given > 0, w / np.where(given > 0, given, 1), 1 / n)
    return {a: (w[:, k].sum(), x) for (a, k), x in zip(number.items(), np.linalg.solve(np.eye(n) - 0.85 * passed.T, np.full(n, 0.15 / n)))}


def test_influence(spark):
    bodies = [{"by": "a", "type": "story"}, {"by": "b", "type": "comment", "parent": 0}, {"by": "a", "type": "comment", "parent": 1},
              {"by": "c", "type": "comment", "parent": 0}, {"by": "c", "type": "comment", "parent": 3}, {"type": "comment", "parent": 0},
              {"by": "a ", "type": "comment", "parent": 5}, {"by": "b", "type": "comment", "parent": 99}, {"by": "c", "type": "comment", "parent": 1}]
    rows = items.parse_items(spark.createDataFrame([(k, json.dumps(b)) for k, b in enumerate(bodies)], "id long, body string"))
    for parsed in (rows, parsed_items(spark, support.data_dir("sf0.001"))):
        found = influence.author_influence(parsed).collect()
        expected = dense_influence(parsed.collect())
        assert {r.author: r.replies for r in found} == {a: k for a, (k, _) in expected.items()}
        assert all(abs(r.influence / expected[r.author][1] - 1) < 1e-4 for r in found) and abs(sum(r.influence for r in found) - 1) < 1e-9
    assert influence.author_influence(rows.limit(0)).count() == 0
