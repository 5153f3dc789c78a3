"""Sentiment distributions by author, fixed window and calendar period.

All views are one ``groupBy(...).agg(count_if ...)``: Spark aggregates partially on the
map side, so a hot author or a constant global key costs one row per task in the
shuffle, not one per post.

Fixed windows are tumbling, ``[start, end)``, aligned to 1970-01-01 UTC. Calendar
periods are UTC days, months and years of the post's own timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpscope.functions.distribution import five_class_counts, summed_counts, three_class_counts
from chirpscope.functions.timestamps import event_time, utc_day, utc_month_start, utc_year
from chirpscope.operators.ranking import top_k_per_group
from chirpscope.schemas import CLASS_COLUMNS

_MICROS_PER_DAY = 86_400_000_000


def window_bounds(time_col, days: int) -> tuple[Column, Column]:
    """Start and end of the epoch-aligned tumbling window of ``days`` holding the time."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    size = days * _MICROS_PER_DAY
    micros = F.unix_micros(t)
    start = micros - F.pmod(micros, F.lit(size))
    return F.timestamp_micros(start), F.timestamp_micros(start + F.lit(size))


def with_window(df: DataFrame, days: int, time_col: str = "record_time") -> DataFrame:
    """Add ``window_start`` and ``window_end``; rows without a time are dropped."""
    start, end = window_bounds(time_col, days)
    return (df.where(F.col(time_col).isNotNull())
              .withColumns({"window_start": start, "window_end": end}))


CALENDAR = {
    "day": ("day", utc_day),
    "month": ("month_start", utc_month_start),
    "year": ("year", utc_year),
}


def with_event_time(df: DataFrame, text_col: str = "timestamp", out: str = "event_time") -> DataFrame:
    """Add the parsed UTC instant of the post's timestamp text, unless already present."""
    if out in df.columns:
        return df
    return df.withColumn(out, event_time(text_col))


def with_period(df: DataFrame, unit: str, time_col: str = "event_time") -> DataFrame:
    """Add the UTC calendar period column (day, month_start or year); drop rows without time."""
    name, fn = CALENDAR[unit]
    return df.where(F.col(time_col).isNotNull()).withColumn(name, fn(time_col))


def sentiment_distribution(posts: DataFrame, by: Sequence[str] = (), window_days: int | None = None,
                           calendar: str | None = None, time_col: str | None = None,
                           label: str = "sentiment", classes: int = 5) -> DataFrame:
    """Distribution of ``label`` per group.

    ``by`` lists key columns; a ``nick`` key drops null authors (they still count in views
    without it). ``window_days`` adds a fixed tumbling window on ``time_col`` (default
    ``record_time``); ``calendar`` ('day', 'month', 'year') adds a UTC calendar period of
    ``time_col`` (default ``event_time``, parsed from the ``timestamp`` text if needed).
    ``classes`` is 5, or 3 for the negative / neutral / positive merge.
    """
    keys = list(by)
    df = posts
    for k in keys:
        if k == "nick":
            df = df.where(F.col("nick").isNotNull())
    if window_days is not None:
        df = with_window(df, window_days, time_col or "record_time")
        keys += ["window_start", "window_end"]
    if calendar is not None:
        col = time_col or "event_time"
        if col == "event_time":
            df = with_event_time(df)
        df = with_period(df, calendar, col)
        keys.append(CALENDAR[calendar][0])
    counts = five_class_counts(label) if classes == 5 else three_class_counts(label)
    if not keys:
        return df.agg(*counts)
    return df.groupBy(*keys).agg(*counts)


def daily_author_counts(posts: DataFrame, time_col: str = "record_time", label: str = "sentiment",
                        by: Sequence[str] = ()) -> DataFrame:
    """Per author (null included) and 1-day window: the base all fixed-window views roll up from.

    30- and 365-day windows are whole epoch-aligned days, so every coarser view is a sum
    over this much smaller table instead of another pass over the posts. ``posts`` counts all
    posts, with or without a label. ``by`` lists columns that split the counts further.
    """
    df = with_window(posts, 1, time_col)
    return df.groupBy("nick", "window_start", *by).agg(*five_class_counts(label), F.count(F.lit(1)).alias("posts"))


def roll_up(daily: DataFrame, window_days: int | None, per_author: bool) -> DataFrame:
    """Sum a :func:`daily_author_counts` table into one fixed-window (or all-time) view.

    The table has one row per author and day, so it is itself the 1-day view of the authors.
    """
    df = daily.where(F.col("nick").isNotNull()) if per_author else daily
    if per_author and window_days == 1:
        return df.select("nick", "window_start", window_bounds("window_start", 1)[1].alias("window_end"), *CLASS_COLUMNS, "posts")
    keys = ["nick"] if per_author else []
    if window_days is not None:
        start, end = window_bounds("window_start", window_days)
        df = df.withColumns({"w_start": start, "w_end": end})
        keys += ["w_start", "w_end"]
    sums = summed_counts([*CLASS_COLUMNS, "posts"])
    out = df.groupBy(*keys).agg(*sums) if keys else df.agg(*sums)
    return out.withColumnsRenamed({"w_start": "window_start", "w_end": "window_end"})


def project_author_sentiment(posts: DataFrame) -> DataFrame:
    """The input of every sentiment view: author, record time and label, rows unchanged."""
    return posts.select("nick", "record_time", "sentiment")


def negative_share_ranking(posts: DataFrame, min_labelled: int = 20, k: int = 10) -> DataFrame:
    """Authors with the largest share of negative posts among those with enough labels.

    labelled counts rows with one of the five labels; negative_share is
    (VERY_NEGATIVE + NEGATIVE) / labelled. Rank by share descending, then nick.
    """
    per_author = sentiment_distribution(posts, by=["nick"])
    labelled = sum((F.col(c) for c in CLASS_COLUMNS), F.lit(0))
    scored = (per_author
              .withColumn("labelled", labelled.cast("long"))
              .where(F.col("labelled") >= min_labelled)
              .withColumn("negative_share",
                          ((F.col("very_negative") + F.col("negative")) / F.col("labelled")).cast("double")))
    ranked = top_k_per_group(scored, [], [F.desc("negative_share"), F.asc("nick")], k)
    return ranked.select("rank", "nick", "labelled", "negative_share")
