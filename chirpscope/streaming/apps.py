"""Three applications that share nothing but topics.

``label`` reads raw posts and publishes them as JSON with their sentiment. ``aggregate`` reads
that topic alone and publishes nine metrics, each to a prefixed topic of its own. Answers come
from the metric topics alone. A topic holds running totals, so of several records with one key
the newest counts. Each application has its own checkpoint and can be stopped and started
whenever it suits, and a batch that is repeated after a crash replaces itself.

Topics are folders here; :func:`chirpscope.sources.kafka.kafka_sink_options` and
:func:`chirpscope.sources.kafka.read_post_topic` connect the same rows to Kafka.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chirpscope.functions.distribution import three_class_counts
from chirpscope.functions.text import hashtags
from chirpscope.functions.timestamps import event_time, utc_day
from chirpscope.operators.ranking import by_count_then_name, top_k_per_group
from chirpscope.schemas import THREE_CLASSES
from chirpscope.streaming import scoring
from chirpscope.streaming.store import COMPACT_EVERY, BatchWriter, read_latest

# Metric -> (what its key is, UTC calendar period of the post's own time).
METRICS = {
    "user": ("author", None),
    "day": (None, "day"),
    "month": (None, "month"),
    "year": (None, "year"),
    "user_day": ("author", "day"),
    "user_month": ("author", "month"),
    "user_year": ("author", "year"),
    "hashtag_day": ("hashtag", "day"),
    "hashtag_month": ("hashtag", "month"),
}
LABELLED = "labelled-posts"
_POST = "id string, nick string, body string, timestamp string, sentiment string"
_COUNTS = [*THREE_CLASSES, "count"]
_RECORD = T.StructType([T.StructField("key", T.StringType()), T.StructField("period_start", T.DateType()),
                        T.StructField("value", T.StringType())])
_RECORD_KEY = ["key", "period_start"]


def start_labelling(spark: SparkSession, envelopes: DataFrame, scorer: scoring.Scorer, topics: str, state: str,
                    trigger: dict | None = None, deduplicate: bool = True) -> list[StreamingQuery]:
    """Label raw posts and publish them to the topic ``labelled-posts``; keeps its records under ``state``.

    When everything present is to be read once, records are complete before they are published.
    """
    trigger = trigger or {"availableNow": True}
    records = f"{state}/records"
    labelling = scoring.start_scoring(envelopes, scorer, records, f"{state}/checkpoints/scoring", trigger, deduplicate=deduplicate)
    if "availableNow" in trigger:
        labelling.awaitTermination()
    return [labelling, scoring.start_publishing(scoring.stream_records(spark, records), f"{topics}/{LABELLED}",
                                                f"{state}/checkpoints/publishing", trigger)]


def start_aggregating(spark: SparkSession, topics: str, state: str, prefix: str = "posts", trigger: dict | None = None,
                      compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep all metrics of the labelled posts and publish what changes, each metric to ``<prefix>-<metric>``.

    Posts are read and parsed once for all metrics.
    """
    published = spark.readStream.schema("key string, value string").parquet(f"{topics}/{LABELLED}")
    writers = {metric: BatchWriter(f"{topics}/{prefix}-{metric}", _RECORD_KEY, _RECORD, compact_every) for metric in METRICS}

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed.persist()
        for metric, write in writers.items():
            counts = ["count"] if METRICS[metric][0] == "hashtag" else list(THREE_CLASSES)
            write(changed.where(F.col("metric") == metric).select(
                "key", "period_start", F.to_json(F.struct(*counts)).alias("value")), batch_id)
        changed.unpersist()

    return (metric_counts(published.select(F.from_json("value", _POST).alias("post")).select("post.*"))
            .writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", f"{state}/checkpoints/metrics")
            .trigger(**(trigger or {"availableNow": True})).start())


def metric_counts(posts: DataFrame) -> DataFrame:
    """All metrics of labelled posts: ``metric``, ``period_start``, ``key`` and their counts, in one aggregation.

    Posts without a time of their own count in metric ``user`` alone, and those without an
    author not in the metrics of users.
    """
    day = utc_day("time")
    starts = {None: F.lit(None).cast("date"), "day": day, "month": F.trunc(day, "month"), "year": F.trunc(day, "year")}

    def counted(metric: str, key: Column, known: Column) -> Column:
        period = METRICS[metric][1]
        known = known & F.col("time").isNotNull() if period else known
        return F.struct(F.when(known, F.lit(metric)).alias("metric"), starts[period].alias("period_start"), key.alias("key"))

    single = [counted(metric, *((F.col("nick"), F.col("nick").isNotNull()) if kind else (F.lit(None).cast("string"), F.lit(True))))
              for metric, (kind, _) in METRICS.items() if kind != "hashtag"]
    of_tags = [metric for metric, (kind, _) in METRICS.items() if kind == "hashtag"]
    tags = F.transform(F.coalesce(hashtags("body"), F.array().cast("array<string>")),
                       lambda tag: F.array(*[counted(metric, tag, F.lit(True)) for metric in of_tags]))
    rows = posts.withColumn("time", event_time("timestamp")).select("sentiment", F.inline(F.concat(F.array(*single), F.flatten(tags))))
    return (rows.where(F.col("metric").isNotNull()).groupBy("metric", "period_start", "key")
            .agg(*three_class_counts(), F.count(F.lit(1)).alias("count")))


def read_metrics(spark: SparkSession, topics: str, prefix: str = "posts", top: int = 10) -> DataFrame:
    """Every metric as its topic has it now; of hashtags the ``top`` most used per period.

    One row per ``metric``, ``period_start`` and ``key``, with ``negative``, ``neutral`` and
    ``positive`` posts or, for hashtags, the ``count`` of their uses.
    """
    parts = []
    for metric, (kind, _) in METRICS.items():
        records = read_latest(spark, f"{topics}/{prefix}-{metric}", _RECORD_KEY, _RECORD)
        counts = F.from_json("value", ", ".join(f"{name} bigint" for name in _COUNTS))
        rows = records.select(F.lit(metric).alias("metric"), "period_start", "key", counts.alias("counts")).select(
            "metric", "period_start", "key", "counts.*")
        parts.append(top_k_per_group(rows, ["period_start"], by_count_then_name(name="key"), top).drop("rank") if kind == "hashtag" else rows)
    return reduce(DataFrame.unionByName, parts)
