"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import pytest
import support

from driftwood.plans import cells, feed, items, lists, staff

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "AggregateInPandas", "PythonMapInArrow", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [feed.decode_posts, feed.post_latest_state, feed.score_deltas, feed.approx_score_quantiles_daily,
     lists.item_lookup, lists.list_churn, items.orphan_comments, cells.cell_decode,
     staff.staff_quoted_scan, staff.count_by_job_title],
)
def test_no_python_in_the_plan(spark, query):
    plan = _plan(query(spark, support.data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_fetch_is_the_python_step(spark):
    assert "MapInPandas" in _plan(lists.document_fetch(spark, support.data_dir("sf0.01")))


def test_top_k_plans_as_take_ordered(spark):
    for query in (staff.top_job_titles, feed.top_posts_by_score, feed.top_authors):
        assert "TakeOrderedAndProject" in _plan(query(spark, support.data_dir("sf0.01")))


def test_scans_read_only_needed_columns(spark):
    plan = _plan(staff.count_by_sex(spark, support.data_dir("sf0.01")))
    assert "ReadSchema: struct<line:string>" in plan
    plan = _plan(feed.status_counts(spark, support.data_dir("sf0.01")))
    assert "key:string" not in plan


def test_state_aggregates_partially_before_the_shuffle(spark):
    plan = _plan(feed.post_latest_state(spark, support.data_dir("sf0.01")))
    assert "partial_max_by" in plan
    plan = _plan(cells.cell_decode(spark, support.data_dir("sf0.01")))
    assert "partial_max_by" in plan
    assert "EqualTo(family,post)" in plan and "In(qualifier, [author,score])" in plan


def test_payload_parsed_once(spark):
    plan = _plan(feed.post_latest_state(spark, support.data_dir("sf0.01")))
    assert plan.count("from_json(") == 1
    assert "Generate inline" in plan
