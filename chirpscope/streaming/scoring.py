"""The stream scoring job: raw envelopes in, one exactly-once table of checked records out.

Every distinct record (kafka_partition, kafka_offset) is classified once, and accepted
posts are decoded and labelled once. All of them land in one Parquet table written by
Spark's file sink, whose metadata log makes the output exactly-once across restarts: a
micro-batch replayed after a crash is recognised and not written twice. The analysed
posts and the quarantine are two filters of that table, so they always agree, and the
view streams read the same table as a stream, scoring nothing again.

Copies of a record are removed by its key, unless the source cannot give any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chirpscope.functions import payloads
from chirpscope.functions.timestamps import event_time
from chirpscope.operators import ingest
from chirpscope.operators.classifier import SentimentModel
from chirpscope.operators.scoring import Lexicon, lexicon_label
from chirpscope.schemas import POST_FIELDS

Scorer = Lexicon | SentimentModel

RECORD_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("record_time", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("nick", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("sentiment", T.StringType()),
])


def checked_records(envelopes: DataFrame, scorer: Scorer, deduplicate: bool = True) -> DataFrame:
    """Envelopes -> one row per distinct record with status, reason and, if accepted, the post.

    ``scorer`` labels the posts: the word list or a trained model. The payload text is kept only for rejected records (the quarantine needs it).

    With ``deduplicate`` every record key stays in state, so a copy is caught however late it
    comes. A source that gives each record once per query, such as Kafka, needs no
    deduplication and then keeps no state here.
    """
    records = envelopes.dropDuplicates(ingest.RECORD_KEY) if deduplicate else envelopes
    classified = ingest.classify(records)
    accepted = F.col("status") == payloads.ACCEPTED
    decoded = [F.when(accepted, text).alias(name)
               for name, text in zip(POST_FIELDS, payloads.post_fields("value", "parsed"))]
    out = classified.select(
        "kafka_partition", "kafka_offset", "key", "record_time", "status", "reason",
        F.when(F.col("status") == payloads.REJECTED, F.col("value")).alias("value"), *decoded)
    out = out.withColumn("event_time", F.when(accepted, event_time("timestamp")))
    if isinstance(scorer, Lexicon):
        out = out.withColumn("sentiment", F.when(accepted, lexicon_label(scorer, "body")))
    else:
        out = scorer.predict(out, out="sentiment")  # null where the body is, as in records that are not accepted
    return out.select(*RECORD_SCHEMA.fieldNames())


def start_scoring(envelopes: DataFrame, scorer: Scorer, records_path: str, checkpoint: str,
                  trigger: dict | None = None, query_name: str | None = None,
                  deduplicate: bool = True) -> StreamingQuery:
    """Start the scoring query: append checked records to ``records_path`` (Parquet file sink)."""
    checked = checked_records(envelopes, scorer, deduplicate)
    writer = (checked.writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(records_path)


def read_records(spark: SparkSession, records_path: str) -> DataFrame:
    """The checked-records table (only files committed by the file sink)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(records_path)


def stream_records(spark: SparkSession, records_path: str) -> DataFrame:
    """The checked-records table as a stream, for queries downstream of scoring."""
    return spark.readStream.schema(RECORD_SCHEMA).parquet(records_path)


def analysed(records: DataFrame) -> DataFrame:
    """Accepted records as analysed posts."""
    return records.where(F.col("status") == payloads.ACCEPTED).select(*ingest.ANALYSED_COLUMNS)


def quarantined(records: DataFrame) -> DataFrame:
    """Rejected records with their payload text and reason."""
    return records.where(F.col("status") == payloads.REJECTED).select(
        "kafka_partition", "kafka_offset", "value", "reason")


def start_publishing(records: DataFrame, out_path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Publish analysed posts as (key = author, value = JSON) records to a folder, exactly once.

    With the Kafka connector on the classpath the same rows can go to a topic with
    ``writeStream.format("kafka")`` and :func:`chirpscope.sources.kafka.kafka_sink_options`.
    """
    rows = ingest.publishable(analysed(records))
    return (rows.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start(out_path))


def start_publishing_to_kafka(records: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Publish analysed posts to a Kafka topic (needs the Kafka connector; at-least-once)."""
    from chirpscope.sources.kafka import kafka_sink_options

    rows = ingest.publishable(analysed(records)).select("key", "value")
    writer = rows.writeStream.format("kafka").option("checkpointLocation", checkpoint)
    for k, v in kafka_sink_options(bootstrap_servers, topic).items():
        writer = writer.option(k, v)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()
