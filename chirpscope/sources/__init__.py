"""Readers for stored tables and post envelopes (Parquet folders or Kafka topics)."""
