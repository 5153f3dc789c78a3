"""Kafka endpoints of the service: the post topic in, analysed posts and views out.

These are thin option layers over Spark's Kafka connector (``spark-sql-kafka``), which
must be on the classpath. A Kafka source yields the same envelope columns the file
sources give (partition, offset, key, value, record time), so every job downstream is
shared between the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_post_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                    starting_offsets: str = "latest") -> DataFrame:
    """The post topic as a stream of envelopes."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return as_envelopes(raw)


def as_envelopes(raw: DataFrame) -> DataFrame:
    """Kafka source rows -> (kafka_partition, kafka_offset, key, value, record_time)."""
    return raw.select(F.col("partition").cast("int").alias("kafka_partition"),
                      F.col("offset").cast("long").alias("kafka_offset"),
                      F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"),
                      F.col("timestamp").alias("record_time"))


def kafka_sink_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Writer options for publishing (key, value) rows to one topic."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
