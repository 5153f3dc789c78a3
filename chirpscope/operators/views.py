"""The nine views of the service, built in batch from analysed posts.

Sentiment views: by author (all time), global per 365/30/1-day window (keys YEAR, MONTH,
DAY) and per author per window. Hashtag views: occurrences per tag per 30/1-day window.

Batch builds share work: posts are aggregated once into a per-author, per-day table (and
a per-tag, per-day table), whose lineage is cut with a reliable checkpoint; every coarser
view is a roll-up of that much smaller table, since 30- and 365-day windows are whole
epoch-aligned days.

Posts can have a column ``late_for``: the window lengths in days whose views leave the post out,
since it came after its window had closed. No window closes before the days in it, so a post
that any view leaves out is also left out of the 1-day views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpscope.functions.distribution import distribution_json
from chirpscope.operators.distributions import daily_author_counts, roll_up, window_bounds
from chirpscope.operators.hashtags import window_counts
from chirpscope.schemas import CLASS_COLUMNS, GLOBAL_KEYS, STORES, VIEW_COLUMNS
from chirpscope.session import checkpoint_root


def _as_view(df: DataFrame, store: str, key) -> DataFrame:
    cols = {"store": F.lit(store), "key": key}
    for c in ("window_start", "window_end"):
        if c not in df.columns:
            cols[c] = F.lit(None).cast("timestamp")
    for c in CLASS_COLUMNS:
        if c not in df.columns:
            cols[c] = F.lit(None).cast("long")
    if "count" not in df.columns:
        cols["count"] = F.lit(None).cast("long")
    if "posts" not in df.columns:
        cols["posts"] = F.col("count")
    return df.withColumns(cols).select(*VIEW_COLUMNS, "posts")


LATE_FOR = "late_for"


def _counted(daily: DataFrame, days: int | None) -> DataFrame:
    """The counts of those posts that the views of one window length hold."""
    if days is None or LATE_FOR not in daily.columns:
        return daily
    return daily.where(~F.coalesce(F.array_contains(LATE_FOR, days), F.lit(False))).drop(LATE_FOR)


def sentiment_views(daily: DataFrame) -> DataFrame:
    """The seven sentiment views from a per-author, per-day count table."""
    parts = []
    for store, (kind, per_author, days) in STORES.items():
        if kind != "sentiment":
            continue
        rolled = roll_up(_counted(daily, days), days, per_author)
        key = F.col("nick") if per_author else F.lit(GLOBAL_KEYS[days])
        parts.append(_as_view(rolled, store, key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hashtag_views(daily_tags: DataFrame) -> DataFrame:
    """The two hashtag views from per-tag, per-day occurrence counts."""
    month_start, month_end = window_bounds("window_start", 30)
    month = (_counted(daily_tags, 30).withColumns({"m_start": month_start, "m_end": month_end})
             .groupBy("hashtag", "m_start", "m_end").agg(F.sum("count").cast("long").alias("count"))
             .withColumnsRenamed({"m_start": "window_start", "m_end": "window_end"}))
    return (_as_view(month, "hashtags-by-month", F.col("hashtag"))
            .unionByName(_as_view(_counted(daily_tags, 1), "hashtags-by-day", F.col("hashtag"))))


def all_views(analysed: DataFrame, cut_lineage: bool = True) -> DataFrame:
    """All nine views of the analysed posts, as rows of (store, key, window, counts).

    ``posts`` is the number of posts or tag occurrences behind an entry.
    """
    late = (LATE_FOR,) if LATE_FOR in analysed.columns else ()
    daily = daily_author_counts(analysed.select("nick", "record_time", "sentiment", *late), by=late)
    daily_tags = window_counts(analysed.select("body", "record_time", *late), 1, by=late)
    if cut_lineage:
        checkpoint_root(analysed.sparkSession)
        daily = daily.checkpoint()
        daily_tags = daily_tags.checkpoint()
    return sentiment_views(daily).unionByName(hashtag_views(daily_tags))


def as_topic_records(views: DataFrame, prefix: str = "demo") -> DataFrame:
    """Views as publishable records: topic ``prefix-store``, group key, JSON value."""
    is_sentiment = F.col("store").startswith("sentiment")
    value = F.when(is_sentiment, distribution_json()).otherwise(F.col("count").cast("string"))
    return views.select(F.concat(F.lit(prefix + "-"), F.col("store")).alias("topic"),
                        "key", "window_start", "window_end", value.alias("value"))
