"""Jobs that show what stands out in the scored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpscope.operators import topics, trends
from chirpscope.sources.tables import SCORED_POSTS, read_table


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags that suddenly took off on a day, by the number of authors using them."""
    return trends.trending_hashtags(read_table(spark, data_dir, SCORED_POSTS))


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hashtag the ten tags most often used together with it."""
    return trends.related_hashtags(read_table(spark, data_dir, SCORED_POSTS))


def negative_mood_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day's share of negative posts, with an alert where it is far above that of the month before."""
    return trends.negative_mood_alerts(read_table(spark, data_dir, SCORED_POSTS))


def discover_post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics that people write about, named by their typical words, with the sentiment of their posts."""
    return topics.post_topics(read_table(spark, data_dir, SCORED_POSTS))
