"""Batch sentiment-distribution jobs over the scored posts table.

Each job is ``job(spark, data_dir) -> DataFrame`` and reads ``scored_posts`` from the
data folder, selecting only the columns it needs so the Parquet scan is pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpscope.operators import distributions as dist
from chirpscope.operators.distributions import sentiment_distribution
from chirpscope.schemas import CLASS_COLUMNS, LABELS
from chirpscope.sources.tables import SCORED_POSTS, read_table


def _posts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, SCORED_POSTS).select(*columns)


def sentiment_distribution_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One five-class distribution over every scored post."""
    return sentiment_distribution(_posts(spark, data_dir, "sentiment"))


def sentiment_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time distribution of each author."""
    return sentiment_distribution(_posts(spark, data_dir, "nick", "sentiment"), by=["nick"])


def _global_window(spark, data_dir, days):
    posts = _posts(spark, data_dir, "record_time", "sentiment")
    return sentiment_distribution(posts, window_days=days)


def _user_window(spark, data_dir, days):
    posts = _posts(spark, data_dir, "nick", "record_time", "sentiment")
    return sentiment_distribution(posts, by=["nick"], window_days=days)


def sentiment_by_year_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global distribution per 365-day tumbling window on record time."""
    return _global_window(spark, data_dir, 365)


def sentiment_by_month_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global distribution per 30-day tumbling window on record time."""
    return _global_window(spark, data_dir, 30)


def sentiment_by_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global distribution per 1-day tumbling window on record time."""
    return _global_window(spark, data_dir, 1)


def sentiment_by_user_year_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-author distribution per 365-day window on record time."""
    return _user_window(spark, data_dir, 365)


def sentiment_by_user_month_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-author distribution per 30-day window on record time."""
    return _user_window(spark, data_dir, 30)


def sentiment_by_user_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-author distribution per 1-day window on record time."""
    return _user_window(spark, data_dir, 1)


def project_author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author, record time and label of every scored post: the input of the sentiment views."""
    return dist.project_author_sentiment(read_table(spark, data_dir, SCORED_POSTS))


def three_class_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time negative / neutral / positive counts per author."""
    return sentiment_distribution(_posts(spark, data_dir, "nick", "sentiment"), by=["nick"], classes=3)


def _calendar(spark, data_dir, unit, by=(), classes=5):
    cols = (*by, "timestamp", "sentiment")
    return sentiment_distribution(_posts(spark, data_dir, *cols), by=list(by), calendar=unit, classes=classes)


def sentiment_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global distribution per UTC calendar day of the post's own timestamp."""
    return _calendar(spark, data_dir, "day").select("day", *CLASS_COLUMNS)


def sentiment_by_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global distribution per UTC calendar month of the post's own timestamp."""
    return _calendar(spark, data_dir, "month").select("month_start", *CLASS_COLUMNS)


def sentiment_by_calendar_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global distribution per UTC calendar year of the post's own timestamp."""
    return _calendar(spark, data_dir, "year").select("year", *CLASS_COLUMNS)


def sentiment_by_user_calendar_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-author distribution per UTC calendar year."""
    return _calendar(spark, data_dir, "year", by=("nick",)).select("nick", "year", *CLASS_COLUMNS)


def sentiment_by_user_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-author distribution per UTC calendar month."""
    return _calendar(spark, data_dir, "month", by=("nick",)).select("nick", "month_start", *CLASS_COLUMNS)


def sentiment_by_user_in_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Each author's distribution over one UTC calendar year of the post's own timestamp."""
    per_year = _calendar(spark, data_dir, "year", by=("nick",))
    return per_year.where(F.col("year") == year).select("nick", *CLASS_COLUMNS)


def three_class_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global negative / neutral / positive counts per UTC calendar day."""
    return _calendar(spark, data_dir, "day", classes=3).select("day", "negative", "neutral", "positive")


def most_negative_authors(spark: SparkSession, data_dir: str, min_labelled: int = 20, k: int = 10) -> DataFrame:
    """The k authors with the largest share of negative posts, among those with enough labels."""
    posts = _posts(spark, data_dir, "nick", "sentiment")
    return dist.negative_share_ranking(posts, min_labelled=min_labelled, k=k)


def author_activity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author and 1-day window on record time: posts, labelled posts and negative share.

    Surfaces bursts from busy authors and how negative they run, in one partial
    aggregation; negative_share is null on a day without labelled posts.
    """
    posts = dist.with_window(_posts(spark, data_dir, "nick", "record_time", "sentiment")
                             .where(F.col("nick").isNotNull()), 1)
    daily = posts.groupBy("nick", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("sentiment").isin(*LABELS)).alias("labelled"),
        F.count_if(F.col("sentiment").isin("VERY_NEGATIVE", "NEGATIVE")).alias("negatives"))
    share = F.when(F.col("labelled") > 0, (F.col("negatives") / F.col("labelled")).cast("double"))
    return daily.select("nick", "window_start", "window_end", "posts", "labelled", share.alias("negative_share"))
