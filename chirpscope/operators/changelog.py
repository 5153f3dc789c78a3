"""State of the stored views, rebuilt from their change log.

Each log entry holds the whole running total of one (store, key, window) group, never a
delta, so the state is the newest entry per group: highest ``kafka_offset``, then latest
``record_time``, then highest ``kafka_partition``. A null value (tombstone) deletes the
group. Null windows (the all-time user view) compare equal.

The newest entry is picked with ``max_by`` inside a ``groupBy``: a partial aggregate on
each task, so a store with a few very busy keys (the global YEAR/MONTH/DAY totals) ships
one row per task and key through the shuffle. Filters on store and window start are on
grouping keys, so Catalyst pushes them below the aggregate into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpscope.functions.distribution import parse_distribution
from chirpscope.functions.labels import window_label
from chirpscope.operators.report import SECTIONS, current, in_report, report_entries
from chirpscope.schemas import CLASS_COLUMNS, GLOBAL_KEYS, GRAINS, HASHTAG_STORES, SENTIMENT_STORES
from chirpscope.sources.table_set import TableSet

GROUP = ["store", "key", "window_start"]
LOG_COLUMNS = ["store", "key", "window_start", "window_end", "value",
               "kafka_partition", "kafka_offset", "record_time"]
_INTEGER = r"^\s*-?\d+\s*\z"


def newest_updates(log: DataFrame, stores: Iterable[str] | None = None) -> DataFrame:
    """Compacted log: the newest update per (store, key, window_start), tombstones kept."""
    if stores is not None:
        log = log.where(F.col("store").isin(*list(stores)))
    order = F.struct("kafka_offset", "record_time", "kafka_partition")
    newest = log.groupBy(*GROUP).agg(F.max_by(F.struct(*LOG_COLUMNS), order).alias("u"))
    return newest.select(*[F.col(f"u.{c}").alias(c) for c in LOG_COLUMNS])


def compact_stored_log(tables: TableSet) -> None:
    """Replace the stored table ``log`` by its newest updates; readers see the old log or the new one."""
    tables.change({"log": newest_updates(tables.read("log"))})


def decoded_counts() -> list[Column]:
    """The five class counts and the hashtag count that a stored value holds, null where it has none."""
    value, is_hashtag = F.col("value"), F.col("store").isin(*HASHTAG_STORES)
    return [*[F.when(F.col("store").isin(*SENTIMENT_STORES), c) for c in parse_distribution("value")],
            F.when(is_hashtag & value.rlike(_INTEGER), F.trim(value).try_cast("bigint"))]


def decode_values(entries: DataFrame) -> DataFrame:
    """Turn stored values into counts: five classes for sentiment stores, count for hashtags."""
    return entries.select("store", "key", "window_start", "window_end",
                          *[count.alias(name) for count, name in zip(decoded_counts(), [*CLASS_COLUMNS, "count"])])


def restore(log: DataFrame, stores: Iterable[str] | None = None) -> DataFrame:
    """Current entries of the stores: newest update per group, deletions applied, values decoded."""
    live = newest_updates(log, stores).where(F.col("value").isNotNull())
    return decode_values(live)


def current_window(log: DataFrame, store: str, days: int, as_of) -> DataFrame:
    """Restore one store and keep the windows starting in the last ``days`` before ``as_of``.

    The store and window filters sit on grouping keys and reach the Parquet scan.
    """
    return restore(log.where(current([(store, days)], as_of)))


def current_sentiment(log: DataFrame, grain: str, by_user: bool, as_of) -> DataFrame:
    """The current window of a sentiment view: grain 'year', 'month' or 'day'.

    ``by_user=True`` reads the per-author store (key is the author), otherwise the global
    one; windows starting in ``[as_of - window length, as_of]`` are returned.
    """
    days = GRAINS[grain]
    store = f"sentiment-by-{grain}-user" if by_user else f"sentiment-by-{grain}"
    return current_window(log, store, days, as_of)


def expire(log: DataFrame, state: DataFrame) -> DataFrame:
    """Retention: drop windows that ended more than one window length before stream time.

    Stream time is the newest ``record_time`` of the whole log, computed by a scalar
    subquery; the all-time user view never expires.
    """
    stream_time = log.select(F.max("record_time")).scalar()
    length = F.col("window_end") - F.col("window_start")
    keep = (F.col("store") == "sentiment-by-user") | ((F.col("window_end") + length) > stream_time)
    return state.where(keep)


def labelled_windows(state: DataFrame) -> DataFrame:
    """``[key@start/end]`` label of every windowed entry."""
    return (state.where(F.col("store") != "sentiment-by-user")
                 .select("store", "window_start", window_label("key", "window_start", "window_end").alias("label")))


def reconcile(state: DataFrame) -> DataFrame:
    """Windows and classes where per-author views do not add up to the global view.

    One aggregation over both sides (no join): each entry is tagged with its grain and
    side, then global and per-author sums are taken per (grain, window). Missing entries
    and null counts count as 0.
    """
    grain_of, side_of = F.lit(None).cast("string"), F.lit(None).cast("string")
    for grain, days in GRAINS.items():
        is_global = (F.col("store") == f"sentiment-by-{grain}") & (F.col("key") == GLOBAL_KEYS[days])
        is_users = F.col("store") == f"sentiment-by-{grain}-user"
        grain_of = F.when(is_global | is_users, F.lit(grain)).otherwise(grain_of)
        side_of = F.when(is_global, F.lit("global")).when(is_users, F.lit("users")).otherwise(side_of)
    tagged = state.withColumns({"grain": grain_of, "side": side_of}).where(F.col("grain").isNotNull())
    sums = []
    for c in CLASS_COLUMNS:
        for side in ("global", "users"):
            part = F.when(F.col("side") == side, F.coalesce(F.col(c), F.lit(0)))
            sums.append(F.coalesce(F.sum(part), F.lit(0)).cast("long").alias(f"{side}_{c}"))
    totals = tagged.groupBy("grain", "window_start").agg(*sums)
    pairs = F.array(*[F.struct(F.lit(c).alias("class"), F.col(f"global_{c}").alias("global_count"),
                               F.col(f"users_{c}").alias("users_count")) for c in CLASS_COLUMNS])
    long = totals.select("grain", "window_start", F.inline(pairs))
    return long.where(F.col("global_count") != F.col("users_count"))


def report(log: DataFrame, as_of, sections: Iterable[str] = tuple(SECTIONS)) -> DataFrame:
    """Report sections as one DataFrame (section, line), from one scan and one aggregation."""
    return report_entries(restore(log.where(in_report(sections, as_of)))).select("section", "line")
