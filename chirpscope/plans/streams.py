"""Streaming jobs, run to completion over a data folder's tables.

Each job reads its table as a stream (``availableNow``: everything present, then stop),
runs the same queries a deployment runs continuously, and returns the stored result.
Working folders (checkpoints, stored views, output tables) are fresh folders under the
session's shared checkpoint folder.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpscope.functions.distribution import summed_counts
from chirpscope.functions.timestamps import utc_month_start
from chirpscope.operators.distributions import with_event_time
from chirpscope.operators.hashtags import tracked_items
from chirpscope.plans.ingest import load_lexicon
from chirpscope.schemas import CLASS_COLUMNS, HASHTAG_STORES, SENTIMENT_STORES, STORES
from chirpscope.session import fresh_dir
from chirpscope.sources.tables import POST_STREAM, SCORED_POSTS, stream_table
from chirpscope.streaming import scoring, sketches
from chirpscope.streaming.app import current_views, run_to_completion
from chirpscope.streaming.grace import late_rows, read_graced_views, start_graced_views
from chirpscope.streaming.views import await_all, read_topics, read_views, start_views, topic_writer

log = logging.getLogger(__name__)


def _envelope_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, POST_STREAM)


def _scored_post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, SCORED_POSTS)


def run_scoring(spark: SparkSession, data_dir: str, root: str) -> str:
    """Run the scoring stream over the envelope table; return the checked-records path."""
    records = f"{root}/records"
    q = scoring.start_scoring(_envelope_stream(spark, data_dir), load_lexicon(spark, data_dir),
                              records, f"{root}/checkpoints/scoring")
    q.awaitTermination()
    return records


def score_post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream envelopes through validation and scoring; return the stored analysed posts."""
    root = fresh_dir(spark, "score-post-stream")
    return scoring.analysed(scoring.read_records(spark, run_scoring(spark, data_dir, root)))


def quarantine_rejected_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine side table written by the scoring stream."""
    root = fresh_dir(spark, "quarantine")
    return scoring.quarantined(scoring.read_records(spark, run_scoring(spark, data_dir, root)))


def publish_scored_posts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the envelope stream, then publish analysed posts as JSON keyed by author."""
    root = fresh_dir(spark, "publish-posts")
    records = run_scoring(spark, data_dir, root)
    out = f"{root}/analysed-posts-topic"
    q = scoring.start_publishing(scoring.stream_records(spark, records), out, f"{root}/checkpoints/publish")
    q.awaitTermination()
    return spark.read.parquet(out).select("kafka_partition", "kafka_offset", "key", "value")


def _maintain(spark: SparkSession, posts: DataFrame, stores, name: str, **options) -> DataFrame:
    root = fresh_dir(spark, name)
    await_all(start_views(posts, stores, f"{root}/views", f"{root}/checkpoints", **options))
    return read_views(spark, f"{root}/views", stores)


def run_streaming_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole service: score the envelope stream once, then keep all nine views current."""
    root = fresh_dir(spark, "streaming-app")
    run_to_completion(spark, _envelope_stream(spark, data_dir), load_lexicon(spark, data_dir), root)
    return current_views(spark, root)


def maintain_sentiment_views(spark: SparkSession, data_dir: str, grace_hours: dict[int, int] | None = None) -> DataFrame:
    """The seven sentiment views kept by streaming queries over the scored posts.

    ``grace_hours`` maps a window length in days to how long its windows stay open for late
    posts; by default nothing is dropped as late. The number of dropped rows is logged.
    """
    root = fresh_dir(spark, "sentiment-views")
    posts, columns = _scored_post_stream(spark, data_dir), ["store", "key", "window_start", "window_end", *CLASS_COLUMNS]
    windowed = [store for store in SENTIMENT_STORES if STORES[store][2]]
    all_time = start_views(posts, [store for store in SENTIMENT_STORES if store not in windowed], f"{root}/all-time", f"{root}/checkpoints")
    await_all([*all_time, start_graced_views(posts, windowed, f"{root}/windows", f"{root}/checkpoints/windows", grace_hours)])
    for days, dropped in late_rows(spark, f"{root}/windows").groupBy("window_days").agg(F.sum("dropped_rows")).collect():
        log.info("%d rows were dropped as late from windows of %d days", dropped, days)
    return (read_views(spark, f"{root}/all-time", ["sentiment-by-user"]).select(*columns)
            .unionByName(read_graced_views(spark, f"{root}/windows").select(*columns)))


def maintain_hashtag_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two hashtag views kept by streaming queries over the scored posts."""
    views = _maintain(spark, _scored_post_stream(spark, data_dir), HASHTAG_STORES, "hashtag-views")
    return views.select("store", F.col("key").alias("hashtag"), "window_start", "window_end", "count")


def publish_view_topics(spark: SparkSession, data_dir: str, prefix: str = "demo") -> DataFrame:
    """Maintain all nine views and publish each one's updates to its own prefixed topic folder."""
    stores = list(STORES)
    root = fresh_dir(spark, "view-topics")
    await_all(start_views(_scored_post_stream(spark, data_dir), stores, f"{root}/views", f"{root}/checkpoints",
                          publish=partial(topic_writer, f"{root}/topics", prefix)))
    return read_topics(spark, f"{root}/topics", stores, prefix)


def stream_sentiment_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-author distribution from the scored post stream."""
    views = _maintain(spark, _scored_post_stream(spark, data_dir), ["sentiment-by-user"], "by-user")
    return views.select(F.col("key").alias("nick"), *CLASS_COLUMNS)


def stream_hashtag_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-tag, per-day occurrence counts from the scored post stream."""
    views = _maintain(spark, _scored_post_stream(spark, data_dir), ["hashtags-by-day"], "tags-by-day")
    return views.select(F.col("key").alias("hashtag"), "window_start", "window_end", "count")


def stream_sentiment_by_calendar_month(spark: SparkSession, data_dir: str, lateness: str | None = None) -> DataFrame:
    """Calendar-month distribution on the post's own time, from a stored daily streaming view.

    ``F.window`` cannot make calendar months, so the stream keeps 1-day windows on the
    parsed event time (with an optional lateness allowance) and months are summed from
    the stored days when read.
    """
    posts = with_event_time(_scored_post_stream(spark, data_dir))
    views = _maintain(spark, posts, ["sentiment-by-day"], "calendar-month", lateness=lateness,
                            time_col="event_time")
    days = views.withColumn("month_start", utc_month_start("window_start"))
    return days.groupBy("month_start").agg(*summed_counts())


def approx_top_hashtags_per_day(spark: SparkSession, data_dir: str, k: int = 10,
                                error: float = 0.01, least_share: float = 0.001) -> DataFrame:
    """Approximate top k tags per 1-day window, maintained on the scored post stream.

    State per window is one frequent-items sketch of bounded size, however many tags a day
    brings. It is large enough that the count of a tag with at least ``least_share`` of the day's
    occurrences is off by at most the part ``error`` of it.
    """
    root = fresh_dir(spark, "approx-top-tags")
    query, schema = sketches.start_sketches(_scored_post_stream(spark, data_dir), f"{root}/sketches",
                                            f"{root}/checkpoints", days=1, max_items_tracked=tracked_items(error, least_share))
    query.awaitTermination()
    return sketches.read_top(spark, f"{root}/sketches", schema, k)
