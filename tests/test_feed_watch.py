"""Checks on the feed itself: how soon messages follow polls, and why messages are malformed."""

from __future__ import annotations

import support
from pyspark.sql import functions as F

from driftwood.functions.documents import wrong_field
from driftwood.plans import feed, lists


def test_first_wrong_field(spark):
    # Made-up payloads, each malformed in one way or more.
    cases = {
        '{"by":"a"': "bad_json", "[1]": "bad_json", '{"by":"a"} {}': "bad_json", '"a"': "bad_json",
        '{"score":"12","by":5}': "by", '{"score":1.5,"zz":[]}': "score", '{"kids":[1,"2"],"time":"x"}': "kids",
        '{"id":99999999999999999999}': "id", '{"descendants":3000000000}': "descendants", '{"url":{},"title":null}': "url",
    }
    df = spark.createDataFrame([(text,) for text in cases], "value string")
    assert {r.value: r.field for r in df.select("value", wrong_field(F.col("value")).alias("field")).collect()} == cases


def test_reject_fields_add_up_to_the_malformed_messages(spark):
    path = support.data_dir("sf0.01")
    rows = feed.reject_fields_daily(spark, path).collect()
    malformed = feed.status_counts(spark, path).where("status = 'malformed'").first()["messages"]
    assert sum(r.messages for r in rows) == malformed and len(rows) == len({(r.day, r.field) for r in rows})


def test_poll_latency_matches_brute_force(spark):
    path = support.data_dir("odd")
    messages = [(r.ts, r.seq, r.id) for r in feed.decoded(spark, path).where("status in ('ok', 'no_author')").collect()]
    pages = {}
    for r in lists.head_page_positions(spark, path).collect():
        pages.setdefault((r.producer, r.poll, r.ts), set()).add(r.id)
    expected = {}
    for (producer, poll, ts), ids in pages.items():
        first = min(((t, seq) for t, seq, i in messages if i in ids and t >= ts), default=None)
        expected[producer, poll] = (ts, first and first[1], first and (first[0] - ts).total_seconds())
    got = lists.poll_latency(spark, path).collect()
    assert len(got) == len(expected)
    for r in got:
        ts, seq, waited = expected[r.producer, r.poll]
        assert (r.ts, r.first_seq) == (ts, seq) and (waited is None) == (r.latency_s is None)
        assert waited is None or abs(waited - r.latency_s) < 1e-6
