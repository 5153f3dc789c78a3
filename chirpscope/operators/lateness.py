"""Records that a zero-grace windowed count would drop as late.

Within one topic partition, records arrive in offset order. With zero grace, a window
closes once stream time (the newest record time seen so far in the partition) reaches
its end; a record whose window has already closed is dropped. So a record is late for a
window size when some earlier record of its partition has a record time at or after the
end of the record's window.

"Newest record time before this offset" is an exclusive running maximum per partition.
A topic partition can hold a large share of all records, so it is never sorted in one
task: offsets are cut into fixed-size blocks, each block is handled on its own, and a
small per-block maximum table carries the running maximum across blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpscope.operators.ingest import RECORD_KEY

DEFAULT_SIZES = (1, 30, 365)
# Offsets per block: each task sorts at most this many records of one partition.
BLOCK_OFFSETS = 1 << 20


def with_block(envelopes: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """Distinct records with their offset block, hash-partitioned by (partition, block).

    One shuffle serves the deduplication (block is a function of the offset, so the key
    is unchanged), the in-block running maximum and the per-block maximum.
    """
    df = envelopes.withColumn("block", F.floor(F.col("kafka_offset") / F.lit(block_offsets)))
    return df.repartition("kafka_partition", "block").dropDuplicates(["kafka_partition", "block", "kafka_offset"])


def prior_max_time(df: DataFrame) -> DataFrame:
    """Add ``prior_max``: the newest record time of earlier offsets in the same partition.

    ``df`` carries ``block`` (see :func:`with_block`).
    """
    in_block = Window.partitionBy("kafka_partition", "block").orderBy("kafka_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    df = df.withColumn("block_prior", F.max("record_time").over(in_block))
    blocks = df.groupBy("kafka_partition", "block").agg(F.max("record_time").alias("block_max"))
    earlier = Window.partitionBy("kafka_partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("kafka_partition", "block", F.max("block_max").over(earlier).alias("carried"))
    joined = df.join(carried, ["kafka_partition", "block"], "left")
    return joined.withColumn("prior_max", F.greatest("block_prior", "carried")).drop("block_prior", "carried")


def late_records(envelopes: DataFrame, sizes: Sequence[int] = DEFAULT_SIZES,
                 block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """One row per distinct record and window size for which the record arrives late.

    ``late_by`` is the time in microseconds from the window's end to the newest record before.
    """
    records = with_block(envelopes.select(*RECORD_KEY, "record_time"), block_offsets)
    with_prior = prior_max_time(records)
    per_size = with_prior.withColumn("window_days", F.explode(F.array(*[F.lit(int(s)) for s in sizes])))
    size_micros = F.col("window_days").cast("long") * F.lit(86_400_000_000)
    micros = F.unix_micros("record_time")
    start_us = micros - F.pmod(micros, size_micros)
    out = per_size.withColumns({"window_start": F.timestamp_micros(start_us),
                                "window_end": F.timestamp_micros(start_us + size_micros)})
    late = out.where(F.col("prior_max") >= F.col("window_end"))
    return late.select(*RECORD_KEY, F.col("window_days").cast("int"), "window_start", "window_end", "record_time",
                       (F.unix_micros("prior_max") - F.unix_micros("window_end")).alias("late_by"))



def grace_periods(envelopes: DataFrame, allowed: Sequence[int] = (0, 1, 10), sizes: Sequence[int] = DEFAULT_SIZES) -> DataFrame:
    """How many hours windows must stay open so that at most ``allowed`` of 1,000 records are lost.

    A record that is h hours behind its window's end is lost with any grace period up to h, so
    one count of late records per full hour answers for all of them. Returns one row per
    ``window_days`` and ``allowed``: ``records``, ``grace_hours`` and the records ``lost`` with it.
    """
    late = late_records(envelopes, sizes).groupBy("window_days", F.floor(F.col("late_by") / 3_600_000_000).alias("hours")).count()
    records = envelopes.select(*RECORD_KEY).distinct().agg(F.count(F.lit(1)).alias("records")).where("records > 0")
    longer = Window.partitionBy("window_days").orderBy(F.desc("grace_hours")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # With a grace period of one hour more than a record needs it is kept; -1 stands for no grace period.
    lost = (late.select("window_days", F.col("hours").alias("grace_hours"), "count")
            .unionByName(records.select(F.explode(F.array(*map(F.lit, sizes))).alias("window_days"), F.lit(-1).cast("long").alias("grace_hours"),
                                        F.lit(0).cast("long").alias("count")))
            .withColumn("lost", F.sum("count").over(longer) - F.col("count"))
            .select("window_days", (F.col("grace_hours") + 1).alias("grace_hours"), "lost"))
    choices = lost.withColumn("records", records.scalar()).withColumn("allowed", F.explode(F.array(*map(F.lit, allowed))))
    return (choices.where(F.col("lost") * 1000 <= F.col("allowed") * F.col("records")).groupBy("window_days", "allowed", "records")
            .agg(F.min(F.struct("grace_hours", "lost")).alias("best")).select("window_days", "allowed", "records", "best.*"))
