"""Message-topic queries against their DuckDB reference SQL, on real and odd tables."""

from __future__ import annotations

import pytest
import support

from driftwood.plans import feed, feed_sql

CASES = [
    ("decode_posts", feed.decode_posts, feed_sql.DECODE_POSTS_SQL),
    ("status_counts", feed.status_counts, feed_sql.STATUS_COUNTS_SQL),
    ("batch_status_counts", feed.batch_status_counts, feed_sql.BATCH_STATUS_COUNTS_SQL),
    ("post_latest_state", feed.post_latest_state, feed_sql.POST_LATEST_STATE_SQL),
    ("post_rejects", feed.post_rejects, feed_sql.POST_REJECTS_SQL),
    ("batch_score_totals", feed.batch_score_totals, feed_sql.BATCH_SCORE_TOTALS_SQL),
    ("batch_avg_score", feed.batch_avg_score, feed_sql.BATCH_AVG_SCORE_SQL),
    ("current_avg_score", feed.current_avg_score, feed_sql.CURRENT_AVG_SCORE_SQL),
    ("running_avg_score", feed.running_avg_score, feed_sql.RUNNING_AVG_SCORE_SQL),
    ("batch_distinct_posts", feed.batch_distinct_posts, feed_sql.BATCH_DISTINCT_POSTS_SQL),
    ("hourly_message_counts", feed.hourly_message_counts, feed_sql.HOURLY_MESSAGE_COUNTS_SQL),
    ("author_activity", feed.author_activity, feed_sql.AUTHOR_ACTIVITY_SQL),
    ("hot_post_per_day", feed.hot_post_per_day, feed_sql.HOT_POST_PER_DAY_SQL),
    ("score_history", feed.score_history, feed_sql.SCORE_HISTORY_SQL),
    ("score_deltas", feed.score_deltas, feed_sql.SCORE_DELTAS_SQL),
    ("top_posts_by_score", feed.top_posts_by_score, feed_sql.TOP_POSTS_BY_SCORE_SQL),
    ("top_authors", feed.top_authors, feed_sql.TOP_AUTHORS_SQL),
    ("post_type_counts", feed.post_type_counts, feed_sql.POST_TYPE_COUNTS_SQL),
    ("posts_created_per_day", feed.posts_created_per_day, feed_sql.POSTS_CREATED_PER_DAY_SQL),
    ("url_host_counts", feed.url_host_counts, feed_sql.URL_HOST_COUNTS_SQL),
    ("duplicate_payloads", feed.duplicate_payloads, feed_sql.DUPLICATE_PAYLOADS_SQL),
    ("reject_summary_daily", feed.reject_summary_daily, feed_sql.REJECT_SUMMARY_DAILY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, query, sql):
    path = support.data_dir(folder)
    df = query(spark, path)
    actual = support.spark_rows(df)
    expected = support.duck_rows(support.duck(path), sql, df.columns)
    support.assert_same_rows(actual, expected)
