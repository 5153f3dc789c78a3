"""Approximate top hashtags per window on a stream, in bounded memory.

The stream keeps one frequent-items sketch (Spark's ``approx_top_k_accumulate``) per
tumbling window in state; its size is capped by ``max_items_tracked`` whatever the number
of distinct tags. Each micro-batch stores the changed windows' sketches in the
batch-versioned layout; reading estimates the top k of the newest sketch per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chirpscope.functions.text import hashtags
from chirpscope.operators.hashtags import tracked_items
from chirpscope.streaming.store import BatchWriter, read_latest


def window_sketches(posts: DataFrame, days: int = 1, max_items_tracked: int = tracked_items(),
                    lateness: str | None = None) -> DataFrame:
    """Streaming aggregate: one tag sketch per tumbling window on record time."""
    df = posts.withWatermark("record_time", lateness) if lateness else posts
    occ = df.select("record_time", F.explode(hashtags("body")).alias("hashtag"))
    sketch = F.expr(f"approx_top_k_accumulate(hashtag, {int(max_items_tracked)})")
    agg = occ.groupBy(F.window("record_time", f"{days} days").alias("w")).agg(sketch.alias("sketch"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sketch")


def start_sketches(posts: DataFrame, root: str, checkpoint: str, days: int = 1,
                   max_items_tracked: int = tracked_items(), lateness: str | None = None,
                   trigger: dict | None = None) -> tuple[StreamingQuery, StructType]:
    """Start the sketch query; return it and the stored rows' schema (needed to read them)."""
    sketches = window_sketches(posts, days, max_items_tracked, lateness)
    query = (sketches.writeStream.outputMode("update").foreachBatch(BatchWriter(root, ["window_start"], sketches.schema))
             .option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    return query, sketches.schema


def read_top(spark: SparkSession, root: str, schema: StructType, k: int = 10) -> DataFrame:
    """Estimated top k tags of every stored window: (window_start, hashtag, estimate)."""
    current = read_latest(spark, root, ["window_start"], schema)
    top = current.select("window_start", F.explode(F.expr(f"approx_top_k_estimate(sketch, {int(k)})")).alias("t"))
    return top.select("window_start", F.col("t.item").alias("hashtag"), F.col("t.count").cast("double").alias("estimate"))
