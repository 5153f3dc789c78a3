"""Batch jobs over raw post envelopes and post bodies: validation, decoding, scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpscope.functions.text import strip_non_ascii
from chirpscope.functions.timestamps import event_time, wall_time
from chirpscope.operators import ingest
from chirpscope.operators.corrections import load_posts
from chirpscope.operators.lateness import grace_periods, late_records
from chirpscope.operators.scoring import Lexicon, label_posts
from chirpscope.schemas import VIEW_COLUMNS
from chirpscope.session import fresh_dir
from chirpscope.sources.table_set import TableSet
from chirpscope.sources.tables import POST_STREAM, RATED_POSTS, SCORED_POSTS, SENTIMENT_LEXICON, read_table


def _envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POST_STREAM)


def load_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon.from_table(read_table(spark, data_dir, SENTIMENT_LEXICON))


def validate_post_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """accepted / rejected (with reason) / skipped for every distinct record."""
    return ingest.validation_report(_envelopes(spark, data_dir))


def quarantine_rejected_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected record with its original payload and reason."""
    return ingest.quarantined_records(_envelopes(spark, data_dir))


def decode_post_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records decoded into post fields, with the envelope key."""
    decoded = ingest.decoded_records(_envelopes(spark, data_dir))
    return decoded.select("kafka_partition", "kafka_offset", "key", "id", "nick", "body", "timestamp")


def parse_post_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post's timestamp text as a UTC instant and as its written wall clock."""
    posts = read_table(spark, data_dir, SCORED_POSTS).select("id", "timestamp")
    return posts.withColumns({"event_time": event_time("timestamp"), "wall_time": wall_time("timestamp")})


def strip_non_ascii_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies with every non-ASCII character deleted."""
    posts = read_table(spark, data_dir, SCORED_POSTS).select("id", "body")
    return posts.withColumn("clean_body", strip_non_ascii("body"))


def _lexicon_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SENTIMENT_LEXICON)


def score_post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon score and label of every scored post body (its stored label ignored)."""
    posts = read_table(spark, data_dir, SCORED_POSTS).select("id", "body")
    scored = label_posts(posts, _lexicon_table(spark, data_dir), score_col="score", label_col="sentiment")
    return scored.select("id", "body", "score", "sentiment")


def compare_scorer_with_upstream_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (stored upstream label, lexicon label) pairs over posts with a body."""
    posts = read_table(spark, data_dir, SCORED_POSTS).select("body", F.col("sentiment").alias("upstream"))
    labelled = label_posts(posts.where(F.col("body").isNotNull()), _lexicon_table(spark, data_dir),
                           label_col="predicted")
    return labelled.groupBy("upstream", "predicted").agg(F.count(F.lit(1)).alias("posts"))


def lexicon_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (human rating, lexicon label) pairs over every rating with a label."""
    ratings = read_table(spark, data_dir, RATED_POSTS).select("body", F.col("label").alias("rater_label"))
    labelled = label_posts(ratings.where(F.col("rater_label").isNotNull()), _lexicon_table(spark, data_dir),
                           label_col="predicted")
    return labelled.groupBy("rater_label", "predicted").agg(F.count(F.lit(1)).alias("ratings"))


def late_posts_zero_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records a zero-grace 1/30/365-day windowed count would drop, in partition arrival order."""
    return late_records(_envelopes(spark, data_dir)).drop("late_by")


def choose_grace_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hours that windows must stay open so that at most 0, 1 or 10 of 1,000 records come too late."""
    return grace_periods(_envelopes(spark, data_dir))


def analysed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring job over the whole envelope table, in batch."""
    return ingest.analysed_posts(_envelopes(spark, data_dir), _lexicon_table(spark, data_dir))


def backfill_views_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all nine views from the whole raw history, replacing the stored views.

    Payloads are checked once. Analysed posts, quarantine and views are stored tables; readers
    see the old views until all new ones are complete.
    """
    tables = TableSet(spark, fresh_dir(spark, "backfill"))
    load_posts(tables, _envelopes(spark, data_dir), _lexicon_table(spark, data_dir))
    return tables.read("views").select(*VIEW_COLUMNS)
