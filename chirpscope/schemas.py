"""Record schemas, sentiment labels and the catalogue of stored views."""

from __future__ import annotations

from pyspark.sql import types as T

# The five sentiment labels, from most negative to most positive, and the output column
# each one is counted in.
LABELS = ["VERY_NEGATIVE", "NEGATIVE", "NEUTRAL", "POSITIVE", "VERY_POSITIVE"]
CLASS_COLUMNS = ["very_negative", "negative", "neutral", "positive", "very_positive"]
# Field names of a distribution when it is written as JSON.
JSON_FIELDS = ["veryNegative", "negative", "neutral", "positive", "veryPositive"]

# Three-class merge: the very classes join their neighbours.
THREE_CLASSES = {
    "negative": ["VERY_NEGATIVE", "NEGATIVE"],
    "neutral": ["NEUTRAL"],
    "positive": ["POSITIVE", "VERY_POSITIVE"],
}

# A post as it travels in the JSON payload of an envelope.
POST_FIELDS = ["id", "timestamp", "nick", "body"]
POST_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in POST_FIELDS])

# A raw message of the post topic.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("record_time", T.TimestampType()),
])

# A post already decoded and labelled upstream.
SCORED_POST_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("nick", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("record_time", T.TimestampType()),
])

# One entry of the view change log.
CHANGELOG_SCHEMA = T.StructType([
    T.StructField("store", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("value", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("record_time", T.TimestampType()),
])

DISTRIBUTION_JSON_SCHEMA = T.StructType([T.StructField(f, T.LongType()) for f in JSON_FIELDS])

# The nine stored views: name -> (kind, grouped per author, window length in days or None).
STORES = {
    "sentiment-by-user": ("sentiment", True, None),
    "sentiment-by-year": ("sentiment", False, 365),
    "sentiment-by-month": ("sentiment", False, 30),
    "sentiment-by-day": ("sentiment", False, 1),
    "sentiment-by-year-user": ("sentiment", True, 365),
    "sentiment-by-month-user": ("sentiment", True, 30),
    "sentiment-by-day-user": ("sentiment", True, 1),
    "hashtags-by-month": ("hashtags", False, 30),
    "hashtags-by-day": ("hashtags", False, 1),
}
SENTIMENT_STORES = [name for name, (kind, _, _) in STORES.items() if kind == "sentiment"]
HASHTAG_STORES = [name for name, (kind, _, _) in STORES.items() if kind == "hashtags"]
# Constant keys of the global (all authors) sentiment stores.
GLOBAL_KEYS = {365: "YEAR", 30: "MONTH", 1: "DAY"}
GRAINS = {"year": 365, "month": 30, "day": 1}

# Columns of a restored or maintained view, across all nine stores.
VIEW_COLUMNS = ["store", "key", "window_start", "window_end", *CLASS_COLUMNS, "count"]
