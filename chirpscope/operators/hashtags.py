"""Hashtag operators: tag lists, occurrences, windowed counts, popularity and top-k.

Counts are of occurrences, not posts: a tag twice in one body counts twice, repeated rows
count again, and tags differing in case are different tags.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpscope.functions.distribution import five_class_counts
from chirpscope.functions.text import hashtag_count, hashtags
from chirpscope.operators.distributions import with_event_time, with_period, with_window
from chirpscope.operators.ranking import by_count_then_name, top_k_per_group


def with_hashtags(posts: DataFrame, body: str = "body", out: str = "hashtags") -> DataFrame:
    """Add the tag list of each raw body (null for a null body)."""
    return posts.withColumn(out, hashtags(body))


def add_hashtag_list(posts: DataFrame) -> DataFrame:
    """Enrich posts with their tag list and its length (both null for a null body)."""
    return (with_hashtags(posts)
            .withColumn("hashtag_count", hashtag_count("hashtags"))
            .select("id", "nick", "body", "timestamp", "hashtags", "hashtag_count"))


def occurrences(posts: DataFrame, keep: tuple[str, ...] = ("id", "record_time")) -> DataFrame:
    """One row per hashtag occurrence; posts without tags give none."""
    return posts.select(*keep, F.explode(hashtags("body")).alias("hashtag"))


def distinct_tags_per_post(posts: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """One row per post and distinct tag of its body (for per-tag sentiment)."""
    return posts.select(*keep, F.explode(F.array_distinct(hashtags("body"))).alias("hashtag"))


def window_counts(posts: DataFrame, days: int, time_col: str = "record_time", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per hashtag and fixed tumbling window, split further by the columns ``by``."""
    occ = occurrences(posts, keep=(time_col, *by))
    occ = with_window(occ, days, time_col)
    return (occ.groupBy("hashtag", "window_start", "window_end", *by)
               .agg(F.count(F.lit(1)).alias("count")))


def calendar_month_counts(posts: DataFrame) -> DataFrame:
    """Occurrences per hashtag and UTC calendar month of the post's own timestamp."""
    df = with_period(with_event_time(posts.select("timestamp", "body")), "month")
    occ = df.select("month_start", F.explode(hashtags("body")).alias("hashtag"))
    return occ.groupBy("month_start", "hashtag").agg(F.count(F.lit(1)).alias("count"))


def popular(counts: DataFrame, threshold: int = 5) -> DataFrame:
    """Counts strictly above the threshold."""
    return counts.where(F.col("count") > threshold)


def top_per_window(counts: DataFrame, k: int = 10, group: tuple[str, ...] = ("window_start",)) -> DataFrame:
    """Top k tags per group by count, ties by tag ascending."""
    return top_k_per_group(counts, list(group), by_count_then_name(), k)


def sentiment_by_hashtag(posts: DataFrame, window_days: int | None = None) -> DataFrame:
    """Sentiment distribution of the posts carrying each tag; a post counts once per distinct tag."""
    keep = ("sentiment", "record_time") if window_days else ("sentiment",)
    tagged = distinct_tags_per_post(posts, keep)
    keys = ["hashtag"]
    if window_days:
        tagged = with_window(tagged, window_days)
        keys += ["window_start", "window_end"]
    return tagged.groupBy(*keys).agg(*five_class_counts())


def top_per_author(posts: DataFrame, k: int = 3) -> DataFrame:
    """Each author's k most used tags over all time (null authors left out)."""
    occ = occurrences(posts.where(F.col("nick").isNotNull()), keep=("nick",))
    counts = occ.groupBy("nick", "hashtag").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counts, ["nick"], by_count_then_name(), k)
    return ranked.select("nick", "rank", "hashtag", "count")


def tracked_items(error: float = 0.01, least_share: float = 0.001) -> int:
    """Items a frequent-items sketch must track to keep an error limit.

    The count of every tag with at least ``least_share`` of a window's occurrences is then off by
    at most the part ``error`` of it. A sketch that tracks m items is off by up to 3.5 / m of all
    occurrences. It only grows with the tags it meets, up to that number.
    """
    return ceil(3.5 / (error * least_share))


def approx_top_per_window(posts: DataFrame, days: int = 1, k: int = 10, max_items_tracked: int = tracked_items()) -> DataFrame:
    """Approximate top k tags per window with a bounded-memory frequent-items sketch.

    Each task keeps one sketch of at most ``max_items_tracked`` items per window, merged
    across tasks; :func:`tracked_items` derives that number from the error allowed.
    """
    occ = with_window(occurrences(posts, keep=("record_time",)), days)
    sketch = F.expr(f"approx_top_k(hashtag, {int(k)}, {int(max_items_tracked)})")
    top = occ.groupBy("window_start").agg(sketch.alias("top"))
    return (top.select("window_start", F.explode("top").alias("t"))
               .select("window_start", F.col("t.item").alias("hashtag"),
                       F.col("t.count").cast("double").alias("estimate")))
