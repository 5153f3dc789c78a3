"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from chirpscope.plans import (hashtags, hashtags_sql, ingest, ingest_sql, maintenance, maintenance_sql, sentiment,
                              sentiment_sql, service, service_sql, stores, stores_sql, streams, streams_sql, trends,
                              trends_sql)
from tests.compare import assert_same, duck

CASES = {
    "sentiment_distribution_total": (sentiment, sentiment_sql),
    "sentiment_by_user": (sentiment, sentiment_sql),
    "sentiment_by_year_window": (sentiment, sentiment_sql),
    "sentiment_by_month_window": (sentiment, sentiment_sql),
    "sentiment_by_day_window": (sentiment, sentiment_sql),
    "sentiment_by_user_year_window": (sentiment, sentiment_sql),
    "sentiment_by_user_month_window": (sentiment, sentiment_sql),
    "sentiment_by_user_day_window": (sentiment, sentiment_sql),
    "project_author_sentiment": (sentiment, sentiment_sql),
    "three_class_by_user": (sentiment, sentiment_sql),
    "sentiment_by_calendar_day": (sentiment, sentiment_sql),
    "sentiment_by_calendar_month": (sentiment, sentiment_sql),
    "sentiment_by_calendar_year": (sentiment, sentiment_sql),
    "sentiment_by_user_calendar_year": (sentiment, sentiment_sql),
    "sentiment_by_user_calendar_month": (sentiment, sentiment_sql),
    "sentiment_by_user_in_year": (sentiment, sentiment_sql),
    "three_class_by_calendar_day": (sentiment, sentiment_sql),
    "most_negative_authors": (sentiment, sentiment_sql),
    "author_activity_by_day": (sentiment, sentiment_sql),
    "hashtag_sentiment_shift": (hashtags, hashtags_sql),
    "extract_hashtags": (hashtags, hashtags_sql),
    "add_hashtag_list": (hashtags, hashtags_sql),
    "explode_hashtag_occurrences": (hashtags, hashtags_sql),
    "hashtag_counts_month_window": (hashtags, hashtags_sql),
    "hashtag_counts_day_window": (hashtags, hashtags_sql),
    "popular_hashtags_day_window": (hashtags, hashtags_sql),
    "popular_hashtags_month_window": (hashtags, hashtags_sql),
    "top_hashtags_per_day": (hashtags, hashtags_sql),
    "top_hashtags_per_month_window": (hashtags, hashtags_sql),
    "top_hashtags_per_calendar_month": (hashtags, hashtags_sql),
    "sentiment_by_hashtag": (hashtags, hashtags_sql),
    "sentiment_by_hashtag_day_window": (hashtags, hashtags_sql),
    "top_hashtags_per_author": (hashtags, hashtags_sql),
    "restore_views_from_changelog": (stores, stores_sql),
    "compact_view_changelog": (stores, stores_sql),
    "expire_old_windows": (stores, stores_sql),
    "keep_view_history": (stores, stores_sql),
    "current_user_distributions": (stores, stores_sql),
    "current_year_sentiment": (stores, stores_sql),
    "current_month_sentiment": (stores, stores_sql),
    "current_day_sentiment": (stores, stores_sql),
    "current_year_sentiment_by_user": (stores, stores_sql),
    "current_month_sentiment_by_user": (stores, stores_sql),
    "current_day_sentiment_by_user": (stores, stores_sql),
    "window_range_scan": (stores, stores_sql),
    "popular_hashtags_from_store": (stores, stores_sql),
    "window_labels": (stores, stores_sql),
    "reconcile_restored_views": (stores, stores_sql),
    "periodic_sentiment_report": (stores, stores_sql),
    "validate_post_payloads": (ingest, ingest_sql),
    "quarantine_rejected_posts": (ingest, ingest_sql),
    "decode_post_json": (ingest, ingest_sql),
    "strip_non_ascii_body": (ingest, ingest_sql),
    "score_post_sentiment": (ingest, ingest_sql),
    "compare_scorer_with_upstream_labels": (ingest, ingest_sql),
    "lexicon_confusion_matrix": (ingest, ingest_sql),
    "parse_post_timestamps": (ingest, ingest_sql),
    "late_posts_zero_grace": (ingest, ingest_sql),
    "choose_grace_period": (ingest, ingest_sql),
    "backfill_views_from_raw": (ingest, streams_sql),
    "score_post_stream": (streams, streams_sql),
    "run_streaming_app": (streams, streams_sql),
    "maintain_sentiment_views": (streams, streams_sql),
    "maintain_hashtag_views": (streams, streams_sql),
    "stream_sentiment_by_user": (streams, streams_sql),
    "stream_hashtag_counts_by_day": (streams, streams_sql),
    "stream_sentiment_by_calendar_month": (streams, streams_sql),
    "publish_scored_posts_json": (streams, streams_sql),
    "publish_view_topics": (streams, streams_sql),
    "report_from_running_service": (service, service_sql),
    "chain_apps_over_topics": (service, service_sql),
    "repair_late_windows": (maintenance, maintenance_sql),
    "forget_author": (maintenance, maintenance_sql),
    "archive_posts_once": (maintenance, maintenance_sql),
    "change_word_weight": (maintenance, maintenance_sql),
    "trending_hashtags": (trends, trends_sql),
    "related_hashtags": (trends, trends_sql),
    "negative_mood_alerts": (trends, trends_sql),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, con, name):
    jobs, sql = CASES[name]
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, con, getattr(sql, name.upper()))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    jobs, sql = CASES[name]
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), getattr(sql, name.upper()))
