"""List, item, cell and staff queries against their DuckDB reference SQL."""

from __future__ import annotations

import pytest
import support

from driftwood.plans import cells, cells_sql, feed, feed_sql, items, items_sql, lists, lists_sql, staff, staff_sql

CASES = [
    ("ranked_ids", lists.ranked_ids, lists_sql.RANKED_IDS_SQL),
    ("snapshot_parse_check", lists.snapshot_parse_check, lists_sql.SNAPSHOT_PARSE_CHECK_SQL),
    ("page_select", lists.page_select, lists_sql.PAGE_SELECT_SQL),
    ("page_select_cycle", lists.page_select_cycle, lists_sql.PAGE_SELECT_CYCLE_SQL),
    ("item_lookup", lists.item_lookup, lists_sql.ITEM_LOOKUP_SQL),
    ("item_urls", lists.item_urls, lists_sql.ITEM_URLS_SQL),
    ("missing_items", lists.missing_items, lists_sql.MISSING_ITEMS_SQL),
    ("rank_history", lists.rank_history, lists_sql.RANK_HISTORY_SQL),
    ("list_churn", lists.list_churn, lists_sql.LIST_CHURN_SQL),
    ("poll_gaps", lists.poll_gaps, lists_sql.POLL_GAPS_SQL),
    ("poll_page_coverage", lists.poll_page_coverage, lists_sql.POLL_PAGE_COVERAGE_SQL),
    ("flatten_item_docs", items.flatten_item_docs, items_sql.FLATTEN_ITEM_DOCS_SQL),
    ("item_type_counts", items.item_type_counts, items_sql.ITEM_TYPE_COUNTS_SQL),
    ("thread_sizes", items.thread_sizes, items_sql.THREAD_SIZES_SQL),
    ("descendants_mismatch", items.descendants_mismatch, items_sql.DESCENDANTS_MISMATCH_SQL),
    ("comment_roots", items.comment_roots, items_sql.COMMENT_ROOTS_SQL),
    ("orphan_comments", items.orphan_comments, items_sql.ORPHAN_COMMENTS_SQL),
    ("cell_decode", cells.cell_decode, cells_sql.CELL_DECODE_SQL),
    ("cell_anomalies", cells.cell_anomalies, cells_sql.CELL_ANOMALIES_SQL),
    ("post_state_merge", cells.post_state_merge, cells_sql.POST_STATE_MERGE_SQL),
    ("metric_merge", cells.metric_merge, cells_sql.METRIC_MERGE_SQL),
    ("score_drift", cells.score_drift, cells_sql.SCORE_DRIFT_SQL),
    ("staff_plain_scan", staff.staff_plain_scan, staff_sql.STAFF_PLAIN_SCAN_SQL),
    ("staff_quoted_scan", staff.staff_quoted_scan, staff_sql.STAFF_QUOTED_SCAN_SQL),
    ("count_by_sex", staff.count_by_sex, staff_sql.COUNT_BY_SEX_SQL),
    ("count_by_sex_quoted", staff.count_by_sex_quoted, staff_sql.COUNT_BY_SEX_QUOTED_SQL),
    ("count_by_job_title", staff.count_by_job_title, staff_sql.COUNT_BY_JOB_TITLE_SQL),
    ("top_job_titles", staff.top_job_titles, staff_sql.TOP_JOB_TITLES_SQL),
    ("top_job_titles_quoted", staff.top_job_titles_quoted, staff_sql.TOP_JOB_TITLES_QUOTED_SQL),
    ("repeated_first_names", staff.repeated_first_names, staff_sql.REPEATED_FIRST_NAMES_SQL),
    ("repeated_user_ids", staff.repeated_user_ids, staff_sql.REPEATED_USER_IDS_SQL),
    ("job_title_by_sex", staff.job_title_by_sex, staff_sql.JOB_TITLE_BY_SEX_SQL),
    ("staff_duplicate_records", staff.staff_duplicate_records, staff_sql.STAFF_DUPLICATE_RECORDS_SQL),
    ("staff_bad_lines", staff.staff_bad_lines, staff_sql.STAFF_BAD_LINES_SQL),
    ("topic_widen_job", feed.topic_widen_job, feed_sql.TOPIC_WIDEN_SQL),
    ("rank_vs_score", lists.rank_vs_score, lists_sql.RANK_VS_SCORE_SQL),
    ("post_purge_job", cells.post_purge_job, cells_sql.POST_PURGE_SQL),
    ("staff_clean_job", staff.staff_clean_job, staff_sql.STAFF_CLEAN_SQL),
    ("staff_load_job", staff.staff_load_job, staff_sql.STAFF_LOAD_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, query, sql):
    path = support.data_dir(folder)
    df = query(spark, path)
    actual = support.spark_rows(df)
    expected = support.duck_rows(support.duck(path), sql, df.columns)
    support.assert_same_rows(actual, expected)
