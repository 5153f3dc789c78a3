"""Sources: Kafka rows map to the envelope columns; single-file tables stream."""

from __future__ import annotations

from datetime import datetime

from chirpscope.operators.ingest import validation_report
from chirpscope.schemas import ENVELOPE_SCHEMA
from chirpscope.sources.kafka import as_envelopes, kafka_sink_options
from chirpscope.sources.tables import SCORED_POSTS, stream_table


def test_kafka_rows_become_envelopes(spark):
    # Rows shaped like the Kafka source's output, made up for the test.
    rows = [(b"ann", b'{"id": "1", "body": "hi"}', "posts", 3, 17, datetime(2024, 1, 1, 10), 0),
            (None, None, "posts", 3, 18, datetime(2024, 1, 1, 11), 0)]
    raw = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                      "timestamp timestamp, timestampType int")
    envelopes = as_envelopes(raw)
    assert envelopes.schema == ENVELOPE_SCHEMA
    assert [tuple(r) for r in envelopes.collect()] == [
        (3, 17, "ann", '{"id": "1", "body": "hi"}', datetime(2024, 1, 1, 10)),
        (3, 18, None, None, datetime(2024, 1, 1, 11))]
    statuses = sorted((r["kafka_offset"], r["status"]) for r in validation_report(envelopes).collect())
    assert statuses == [(17, "accepted"), (18, "skipped")]
    assert kafka_sink_options("broker:9092", "demo-x") == {"kafka.bootstrap.servers": "broker:9092", "topic": "demo-x"}


def test_single_file_table_streams_all_rows(spark, sf001, tmp_path):
    stream = stream_table(spark, sf001, SCORED_POSTS)
    query = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ck")) \
        .trigger(availableNow=True).start(str(tmp_path / "out"))
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == spark.read.parquet(f"{sf001}/scored_posts.parquet").count()
