"""Jobs that serve reads from the stored views, rebuilt from their change log.

The log is the durable form of the nine views; restoring it is what a restart with
wiped local state does. Reads of the current window push the store and window filters
into the Parquet scan before the newest-update aggregation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpscope.operators import changelog as log_ops
from chirpscope.operators.history import add_updates
from chirpscope.operators.ranking import by_count_then_name, top_k_per_group
from chirpscope.operators.report import current
from chirpscope.schemas import CLASS_COLUMNS, VIEW_COLUMNS
from chirpscope.session import fresh_dir
from chirpscope.sources.table_set import TableSet
from chirpscope.sources.tables import VIEW_CHANGELOG, read_table

# Instant the read jobs treat as "now" unless told otherwise.
DEFAULT_AS_OF = datetime(2025, 3, 20, 12, 0, 0, tzinfo=timezone.utc)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VIEW_CHANGELOG)


def current_sentiment(spark: SparkSession, data_dir: str, grain: str, by_user: bool,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distribution of the current window of one grain, global or (``by_user``) per author."""
    entries = log_ops.current_sentiment(_log(spark, data_dir), grain, by_user, as_of)
    key = F.col("key").alias("nick") if by_user else F.col("key")
    return entries.select(key, "window_start", "window_end", *CLASS_COLUMNS)


def current_year_sentiment(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Global distribution of the current 365-day window."""
    return current_sentiment(spark, data_dir, "year", False, as_of)


def current_month_sentiment(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Global distribution of the current 30-day window."""
    return current_sentiment(spark, data_dir, "month", False, as_of)


def current_day_sentiment(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Global distribution of the current 1-day window."""
    return current_sentiment(spark, data_dir, "day", False, as_of)


def current_year_sentiment_by_user(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each author's distribution in the current 365-day window."""
    return current_sentiment(spark, data_dir, "year", True, as_of)


def current_month_sentiment_by_user(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each author's distribution in the current 30-day window."""
    return current_sentiment(spark, data_dir, "month", True, as_of)


def current_day_sentiment_by_user(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each author's distribution in the current 1-day window."""
    return current_sentiment(spark, data_dir, "day", True, as_of)


def current_user_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every author's current all-time distribution."""
    state = log_ops.restore(_log(spark, data_dir), ["sentiment-by-user"])
    return state.select(F.col("key").alias("nick"), *CLASS_COLUMNS)


def popular_hashtags_from_store(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                threshold: int = 5, k: int = 10) -> DataFrame:
    """Top tags of the current day and 30-day window, from the stored hashtag views."""
    reads = [("hashtags-by-day", 1), ("hashtags-by-month", 30)]
    state = log_ops.restore(_log(spark, data_dir).where(current(reads, as_of)))
    period = F.when(F.col("store") == "hashtags-by-day", F.lit("day")).otherwise(F.lit("month"))
    entries = (state.withColumn("period", period).where(F.col("count") > threshold)
               .withColumnRenamed("key", "hashtag"))
    ranked = top_k_per_group(entries, ["period", "window_start"], by_count_then_name(), k)
    return ranked.select("period", "window_start", "rank", "hashtag", "count")


def restore_views_from_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of all nine views, written as a stored table before it is served."""
    state = log_ops.restore(_log(spark, data_dir)).select(*VIEW_COLUMNS)
    target = fresh_dir(spark, "restored-views")
    state.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def compact_view_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored log reduced to the newest update per group, tombstones kept.

    The compacted log takes the place of the stored one in one step.
    """
    tables = TableSet(spark, fresh_dir(spark, "changelog"))
    tables.change({"log": _log(spark, data_dir)})
    log_ops.compact_stored_log(tables)
    return tables.read("log")


def keep_view_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past state of the stored views: what each entry showed, from when and until when."""
    return add_updates(TableSet(spark, fresh_dir(spark, "view-history")), _log(spark, data_dir))


def expire_old_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restored views minus windows past their retention."""
    log = _log(spark, data_dir)
    return log_ops.expire(log, log_ops.restore(log)).select(*VIEW_COLUMNS)


def window_range_scan(spark: SparkSession, data_dir: str, store: str = "sentiment-by-day-user",
                      days: int = 7, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Entries of one windowed store starting within the last ``days`` before ``as_of``."""
    entries = log_ops.current_window(_log(spark, data_dir), store, days, as_of)
    return entries.select("key", "window_start", "window_end", *CLASS_COLUMNS)


def window_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``[key@start/end]`` label of every windowed view entry."""
    return log_ops.labelled_windows(log_ops.restore(_log(spark, data_dir)))


def reconcile_restored_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows and classes where per-author views disagree with the global view."""
    stores = [f"sentiment-by-{g}{s}" for g in ("year", "month", "day") for s in ("", "-user")]
    return log_ops.reconcile(log_ops.restore(_log(spark, data_dir), stores))


def periodic_sentiment_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The seven report sections at ``as_of`` as (section, line) rows."""
    return log_ops.report(_log(spark, data_dir), as_of)
