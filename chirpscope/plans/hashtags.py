"""Batch hashtag jobs over the scored posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpscope.operators import hashtags as tags
from chirpscope.schemas import CLASS_COLUMNS
from chirpscope.sources.tables import SCORED_POSTS, read_table


def _posts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, SCORED_POSTS).select(*columns)


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag list of every post body (null body: null list)."""
    return tags.with_hashtags(_posts(spark, data_dir, "id", "body"))


def add_hashtag_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts enriched with their tag list and tag count."""
    return tags.add_hashtag_list(_posts(spark, data_dir, "id", "nick", "body", "timestamp"))


def explode_hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag occurrence, with post id and record time."""
    occ = tags.occurrences(_posts(spark, data_dir, "id", "body", "record_time"))
    return occ.select("id", "hashtag", "record_time")


def hashtag_counts_month_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per tag and 30-day window on record time."""
    return tags.window_counts(_posts(spark, data_dir, "body", "record_time"), 30)


def hashtag_counts_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per tag and 1-day window on record time."""
    return tags.window_counts(_posts(spark, data_dir, "body", "record_time"), 1)


def popular_hashtags_day_window(spark: SparkSession, data_dir: str, threshold: int = 5) -> DataFrame:
    """Tags counted more than ``threshold`` times within a 1-day window."""
    return tags.popular(hashtag_counts_day_window(spark, data_dir), threshold)


def popular_hashtags_month_window(spark: SparkSession, data_dir: str, threshold: int = 5) -> DataFrame:
    """Tags counted more than ``threshold`` times within a 30-day window."""
    return tags.popular(hashtag_counts_month_window(spark, data_dir), threshold)


def top_hashtags_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k tags of each 1-day window."""
    ranked = tags.top_per_window(hashtag_counts_day_window(spark, data_dir), k)
    return ranked.select("window_start", "window_end", "rank", "hashtag", "count")


def top_hashtags_per_month_window(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k tags of each 30-day window."""
    ranked = tags.top_per_window(hashtag_counts_month_window(spark, data_dir), k)
    return ranked.select("window_start", "window_end", "rank", "hashtag", "count")


def top_hashtags_per_calendar_month(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k tags of each UTC calendar month of the posts' own timestamps."""
    counts = tags.calendar_month_counts(_posts(spark, data_dir, "timestamp", "body"))
    ranked = tags.top_per_window(counts, k, group=("month_start",))
    return ranked.select("month_start", "rank", "hashtag", "count")


def approx_top_hashtags_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Approximate top k tags per 1-day window from a bounded-memory sketch."""
    return tags.approx_top_per_window(_posts(spark, data_dir, "body", "record_time"), days=1, k=k)


def sentiment_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time distribution of the posts carrying each tag."""
    return tags.sentiment_by_hashtag(_posts(spark, data_dir, "body", "sentiment"))


def sentiment_by_hashtag_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the posts carrying each tag, per 1-day window on record time."""
    return tags.sentiment_by_hashtag(_posts(spark, data_dir, "body", "sentiment", "record_time"), window_days=1)


def top_hashtags_per_author(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each author's k most used tags."""
    return tags.top_per_author(_posts(spark, data_dir, "nick", "body"), k)


def hashtag_sentiment_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag and 1-day window: negative share of the posts carrying it, and its change.

    A post counts once per distinct tag of its body. previous_share is the tag's share on
    its previous day with labelled posts; shift is the difference, flagging tags turning
    sour. The day-over-day step is a window per tag over its days, whose size is the
    number of days the tag was used, not the number of posts.
    """
    daily = tags.sentiment_by_hashtag(_posts(spark, data_dir, "body", "sentiment", "record_time"), window_days=1)
    labelled = sum((F.col(c) for c in CLASS_COLUMNS), F.lit(0))
    share = (F.col("very_negative") + F.col("negative")) / labelled
    rated = daily.where(labelled > 0).select("hashtag", "window_start", share.cast("double").alias("negative_share"))
    previous = F.lag("negative_share").over(Window.partitionBy("hashtag").orderBy("window_start"))
    return (rated.withColumn("previous_share", previous)
                 .withColumn("shift", F.col("negative_share") - F.col("previous_share")))
