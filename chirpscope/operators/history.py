"""Every past state of the stored views, from their change log.

At any moment an entry shows the newest update among those recorded until then. A busy entry,
such as the total of all authors, has a large part of all updates, so its updates are handled
in blocks of one day, and small tables carry what earlier and later blocks say.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpscope.operators.changelog import decoded_counts
from chirpscope.operators.report import instant
from chirpscope.schemas import CLASS_COLUMNS, VIEW_COLUMNS
from chirpscope.sources.table_set import TableSet

_ENTRY = ["store", "key", "start"]  # start: that of the window in microseconds, never null
_ALWAYS = -(1 << 62)
_UPDATE = ["store", "key", "window_start", "window_end", "value", "kafka_partition", "kafka_offset", "record_time"]


def view_history(log: DataFrame) -> DataFrame:
    """One row per entry and unbroken period in which it shows the same window end and counts.

    ``valid_from`` is the first instant of the period, ``valid_to`` the first one after it, null
    if it lasts. Deleted entries have no period. Repeated updates start no new one, and the
    order of rows does not matter.
    """
    shown = F.struct(F.col("value").isNotNull().alias("present"), "window_end",
                     *[count.alias(name) for count, name in zip(decoded_counts(), [*CLASS_COLUMNS, "count"])])
    update = F.struct("kafka_offset", "record_time", "kafka_partition", F.when(F.col("value").isNotNull(), shown).alias("shown"))
    start = F.coalesce(F.unix_micros("window_start"), F.lit(_ALWAYS))
    newest = (log.withColumn("start", start).groupBy(*_ENTRY, "record_time").agg(F.max(update).alias("update"))
              .withColumn("block", F.floor(F.unix_micros("record_time") / 86_400_000_000)))
    before = Window.partitionBy(*_ENTRY, "block").orderBy("record_time").rowsBetween(Window.unboundedPreceding, -1)
    blocks = newest.groupBy(*_ENTRY, "block").agg(F.max("update").alias("carried"))
    prior = F.greatest(F.max("update").over(before), "carried")
    states = newest.join(_over_blocks(blocks, "carried", F.max, F.asc("block")), [*_ENTRY, "block"], "left").withColumn("prior", prior)
    changes = states.withColumn("shown", F.greatest("update", "prior")["shown"]).where(~F.col("shown").eqNullSafe(F.col("prior.shown")))
    after = Window.partitionBy(*_ENTRY, "block").orderBy("record_time").rowsBetween(1, 1)
    firsts = changes.groupBy(*_ENTRY, "block").agg(F.min("record_time").alias("later"))
    periods = changes.join(_over_blocks(firsts, "later", F.min, F.desc("block")), [*_ENTRY, "block"], "left").withColumn(
        "valid_to", F.coalesce(F.min("record_time").over(after), "later")).where("shown is not null")
    begin = F.when(F.col("start") != _ALWAYS, F.timestamp_micros("start")).alias("window_start")
    return periods.select("store", "key", begin, "shown.*", F.col("record_time").alias("valid_from"), "valid_to").select(
        *VIEW_COLUMNS, "valid_from", "valid_to")


def _over_blocks(blocks: DataFrame, column: str, summed, order: Column) -> DataFrame:
    """For each block of an entry what all blocks before it in ``order`` say together."""
    earlier = Window.partitionBy(*_ENTRY).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumn(column, summed(column).over(earlier))


def add_updates(tables: TableSet, log: DataFrame) -> DataFrame:
    """Add updates of the views to a stored history, in any order and as often as they come; returns it.

    Only entries with new updates are worked out again. Table ``updates`` keeps every update,
    since a late one can change the past.
    """
    known, new = tables.folders(), tables.stage(log.select(*_UPDATE).distinct())
    if "history" not in known:
        tables.change({"history": view_history(new), "updates": new})
        return tables.read("history")
    touched = new.select("store", "key", "window_start").distinct()

    def same(rows: DataFrame) -> Column:
        return reduce(Column.__and__, [rows[c].eqNullSafe(touched[c]) for c in touched.columns])

    history, updates = tables.read("history"), tables.read("updates")
    again = view_history(updates.join(touched, same(updates), "left_semi").unionByName(new))
    tables.change({"history": history.join(touched, same(history), "left_anti").unionByName(again)}, add={"updates": new})
    return tables.read("history")


def views_at(history: DataFrame, moment) -> DataFrame:
    """All views as they stood at a given moment."""
    now = instant(moment)
    return history.where((F.col("valid_from") <= now) & (F.col("valid_to").isNull() | (F.col("valid_to") > now))).select(*VIEW_COLUMNS)
