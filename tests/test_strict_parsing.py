"""Text that is nearly right: quoted CSV lines, JSON that is not one value, and broken single rows."""

from __future__ import annotations

import csv
import os

import pytest
import support
from pyspark.sql import functions as F

from driftwood.functions.binary import bytes_to_string
from driftwood.functions.documents import is_one_value
from driftwood.operators.items import parse_items
from driftwood.operators.lists import parse_id_list
from driftwood.operators.posts import decode_messages, score_deltas
from driftwood.sources.delimited import index_value, quoted_fields, strip_trailing_cr

# Lines made up for this test, and the fields that a CSV reader finds in them.
LINES = {
    ",u1,Ann": [None, "u1", "Ann"],
    '5,"Engineer, civil",x': ["5", "Engineer, civil", "x"],
    '"a ""b"" c",d': ['a "b" c', "d"],
    '1,"open, to the end': ["1", "open, to the end"],
    ",,": [None, None, None],
    '"",x': ["", "x"],
    "1," + '"' + "y" * 100_000 + '"': ["1", "y" * 100_000],
}


def test_quoted_fields(spark):
    rows = spark.createDataFrame([(x,) for x in LINES], "line string").select("line", quoted_fields(F.col("line")).alias("f"))
    assert {r.line: r.f for r in rows.collect()} == LINES


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_quoted_fields_agree_with_a_csv_reader(spark, size):
    lines = spark.read.parquet(os.path.join(support.data_dir(size), "staff_lines.parquet"))
    text = strip_trailing_cr(F.col("line"))
    rows = lines.where(text != "").select(text.alias("t"), quoted_fields(text).alias("f")).collect()
    wrong = [r.t for r in rows if [x or "" for x in r.f] != next(csv.reader([r.t]))]
    assert rows and not wrong, wrong[:3]


def test_index_and_carriage_returns(spark):
    row = spark.createDataFrame([("5\r", "x\r\r")], "a string, b string").select(index_value(F.col("a")), strip_trailing_cr(F.col("b"))).first()
    assert tuple(row) == (None, "x\r")


def test_one_json_value(spark):
    texts = {'{"a":1}': True, " [1, 2] ": True, '{"a":1}{"b":2}': False, '{"a":1} x}': False, "[1] [2]": False, "": False, None: False,
             '{"by":"a"},0] junk': False, "[1],0] x": False, "[1]} x": False, '[1],"b":[2': False, '1],"b":[2,[0': False, "1}, 2]": False,
             '[{"a":"],0]"}]': True, ' "x" ': True}
    rows = spark.createDataFrame([(x,) for x in texts], "t string").select("t", is_one_value(F.col("t")).alias("one"))
    assert {r.t: r.one for r in rows.collect()} == texts
    lists = spark.createDataFrame([("[1] [2]",), ("[1, 2]",), ("[1],0] x",)], "t string").select(parse_id_list(F.col("t")).alias("ids"))
    assert [r.ids for r in lists.collect()] == [None, [1, 2], None]


def test_messages_that_are_not_one_object(spark):
    values = ['{"by":"a"}{"by":"b"}', "{'by':'a'}", '{"by":"a","score":NaN}', '{"by":"a"} junk}', '{"by":"a"},0] junk', '{"by":"a"}', '{"by":"a","by":"b"}']
    rows = spark.createDataFrame(list(enumerate(values)), "seq long, value string").withColumn("ts", F.current_timestamp())
    assert [r.status for r in decode_messages(rows).orderBy("seq").collect()] == ["malformed"] * 5 + ["ok"] * 2


def test_items_are_read_like_messages(spark):
    bodies = {
        1: '{"type":"story","type":"comment","parent":2}', 2: '{"type":"comment","parent":1.5,"kids":["3",4.5,5,null]}',
        3: '{"type":"comment"} junk', 4: '{"type":"comment"},0] junk', 5: '[{"type":"comment"}]', 6: None, 7: '{"deleted":true,"kids":7}',
    }
    rows = parse_items(spark.createDataFrame(list(bodies.items()), "id long, body string")).collect()
    assert {r.id: (r.type, r.parent, r.kids, r.deleted) for r in rows} == {
        1: ("comment", 2, None, False), 2: ("comment", None, [5], False), 7: (None, None, None, True)}


def test_single_rows_do_not_stop_a_job(spark):
    assert spark.range(1).select(bytes_to_string(F.unhex(F.lit("61FF")))).first()[0] == "a\ufffd"
    values = [(1, '{"by":"a","id":7,"score":-2000000000}'), (2, '{"by":"a","id":7,"score":2000000000}')]
    rows = spark.createDataFrame(values, "seq long, value string").withColumn("ts", F.current_timestamp())
    assert [r.delta for r in score_deltas(decode_messages(rows)).orderBy("seq").collect()] == [None, None]
