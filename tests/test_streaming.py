"""Streaming jobs, run to completion, equal their batch counterparts exactly."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from chirpscope.operators import ingest as ingest_ops
from chirpscope.operators.views import all_views
from chirpscope.plans import hashtags, ingest, ingest_sql, sentiment, streams
from chirpscope.schemas import VIEW_COLUMNS
from tests.compare import assert_same, duck, spark_rows


def assert_equal_frames(left, right):
    cols = sorted(left.columns)
    assert cols == sorted(right.columns)
    got, want = spark_rows(left, cols), spark_rows(right, cols)
    assert got == want, f"{sum((got - want).values())} extra, {sum((want - got).values())} missing"


@pytest.fixture(scope="module")
def batch_views(spark, sf001):
    return all_views(ingest.analysed_posts(spark, sf001)).select(*VIEW_COLUMNS).cache()


def test_stream_by_user_equals_batch(spark, sf001):
    assert_equal_frames(streams.stream_sentiment_by_user(spark, sf001), sentiment.sentiment_by_user(spark, sf001))


def test_stream_hashtags_by_day_equals_batch(spark, sf001):
    assert_equal_frames(streams.stream_hashtag_counts_by_day(spark, sf001),
                        hashtags.hashtag_counts_day_window(spark, sf001))


def test_stream_calendar_month_equals_batch(spark, sf001):
    assert_equal_frames(streams.stream_sentiment_by_calendar_month(spark, sf001),
                        sentiment.sentiment_by_calendar_month(spark, sf001))


def test_maintained_sentiment_views_equal_batch_windows(spark, sf001):
    views = streams.maintain_sentiment_views(spark, sf001).cache()
    by_day = views.where(F.col("store") == "sentiment-by-day-user").select(
        F.col("key").alias("nick"), "window_start", "window_end", "very_negative", "negative", "neutral",
        "positive", "very_positive")
    assert_equal_frames(by_day, sentiment.sentiment_by_user_day_window(spark, sf001))
    year = views.where(F.col("store") == "sentiment-by-year").drop("store", "key")
    assert_equal_frames(year, sentiment.sentiment_by_year_window(spark, sf001))
    assert views.select("store").distinct().count() == 7


def test_maintained_hashtag_views_equal_batch(spark, sf001):
    views = streams.maintain_hashtag_views(spark, sf001)
    month = views.where(F.col("store") == "hashtags-by-month").drop("store")
    assert_equal_frames(month, hashtags.hashtag_counts_month_window(spark, sf001))


def test_streaming_app_equals_backfill(spark, sf001, batch_views):
    assert_equal_frames(streams.run_streaming_app(spark, sf001), batch_views)
    assert_equal_frames(ingest.backfill_views_from_raw(spark, sf001), batch_views)


def test_scored_stream_equals_batch_scoring(spark, sf001):
    assert_equal_frames(streams.score_post_stream(spark, sf001), ingest.analysed_posts(spark, sf001))


def test_stream_quarantine_matches_sql(spark, sf001):
    assert_same(streams.quarantine_rejected_posts(spark, sf001), duck(sf001), ingest_sql.QUARANTINE_REJECTED_POSTS)


def test_published_posts_round_trip(spark, sf001):
    published = {(r["kafka_partition"], r["kafka_offset"]): r for r in
                 streams.publish_scored_posts_json(spark, sf001).collect()}
    analysed = ingest.analysed_posts(spark, sf001).collect()
    assert len(published) == len(analysed)
    for row in analysed:
        out = published[(row["kafka_partition"], row["kafka_offset"])]
        assert out["key"] == row["nick"]
        value = json.loads(out["value"])
        assert set(value) == {"id", "nick", "body", "timestamp", "sentiment"}
        assert all(value[k] == row[k] for k in value)


def test_view_topics_hold_newest_totals(spark, sf001):
    topics = streams.publish_view_topics(spark, sf001).collect()
    scored = spark.read.parquet(f"{sf001}/scored_posts.parquet")
    views = all_views(scored, cut_lineage=False).collect()
    expected = {(f"demo-{r['store']}", r["key"], r["window_start"]): r for r in views}
    assert len(topics) == len(expected)
    for t in topics:
        view = expected[(t["topic"], t["key"], t["window_start"])]
        value = json.loads(t["value"])
        if view["store"].startswith("hashtags"):
            assert value == view["count"]
        else:
            assert value == {"veryNegative": view["very_negative"], "negative": view["negative"],
                             "neutral": view["neutral"], "positive": view["positive"],
                             "veryPositive": view["very_positive"]}


def test_checked_records_keep_every_distinct_record_once(spark, sf001):
    envelopes = spark.read.parquet(f"{sf001}/post_stream.parquet")
    report = ingest_ops.validation_report(envelopes)
    assert report.count() == envelopes.select("kafka_partition", "kafka_offset").distinct().count()


def test_scoring_without_deduplication_keeps_no_state_and_loses_nothing(spark, sf001, tmp_path):
    from chirpscope.operators.ingest import analysed_posts
    from chirpscope.plans.ingest import load_lexicon
    from chirpscope.sources.tables import POST_STREAM, stream_table
    from chirpscope.streaming import scoring

    records = str(tmp_path / "records")
    query = scoring.start_scoring(stream_table(spark, sf001, POST_STREAM), load_lexicon(spark, sf001), records,
                                  str(tmp_path / "checkpoint"), deduplicate=False)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
    stored = scoring.analysed(scoring.read_records(spark, records))
    envelopes = spark.read.parquet(f"{sf001}/{POST_STREAM}.parquet")
    assert_equal_frames(stored, analysed_posts(envelopes, load_lexicon(spark, sf001), deduplicate=False))


def test_service_started_side_by_side_reaches_the_batch_views(spark, sf001, tmp_path, batch_views):
    from chirpscope.plans.ingest import load_lexicon
    from chirpscope.sources.tables import POST_STREAM, stream_table
    from chirpscope.streaming.app import current_views, start_app

    root = str(tmp_path / "service")
    app = start_app(spark, stream_table(spark, sf001, POST_STREAM), load_lexicon(spark, sf001), root,
                    trigger={"processingTime": "1 second"})
    try:
        app.scoring.processAllAvailable()
        for q in app.queries():
            q.processAllAvailable()
    finally:
        app.stop()
    assert_equal_frames(current_views(spark, root), batch_views)
    from chirpscope.streaming.app import top_tags

    daily = top_tags(spark, app).collect()
    assert daily and all(r["estimate"] >= 1 for r in daily)
