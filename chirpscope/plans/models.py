"""Jobs that train the text sentiment classifier on human ratings and apply it."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from chirpscope.operators import disputes, promotion
from chirpscope.operators.classifier import SentimentModel
from chirpscope.plans.ingest import load_lexicon
from chirpscope.session import fresh_dir
from chirpscope.sources.table_set import TableSet
from chirpscope.sources.tables import RATED_POSTS, SCORED_POSTS, read_table


def train_model(spark: SparkSession, data_dir: str) -> SentimentModel:
    """Fit the classifier on every rating with a label (body text only)."""
    return SentimentModel.fit(read_table(spark, data_dir, RATED_POSTS).select("body", "label"))


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the rated posts and label every rated post (one row per post)."""
    model = train_model(spark, data_dir)
    posts = read_table(spark, data_dir, RATED_POSTS).select("post_id", "body").dropDuplicates(["post_id"])
    return model.predict(posts).select("post_id", "predicted")


def score_posts_with_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every scored post body with the classifier trained on the rated posts."""
    model = train_model(spark, data_dir)
    posts = read_table(spark, data_dir, SCORED_POSTS).select("id", "body")
    return model.predict(posts).select("id", "predicted")


def promote_better_scorer(spark: SparkSession, data_dir: str,
                          cutoff: datetime = datetime(2024, 10, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Compare a newly trained model with the word list on posts rated since ``cutoff``, and promote the better one."""
    tables = TableSet(spark, fresh_dir(spark, "scorers"))
    return promotion.promote_better_scorer(tables, read_table(spark, data_dir, RATED_POSTS), load_lexicon(spark, data_dir), cutoff)


def settle_rating_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training label per rated post, with careful raters counting for more than careless ones."""
    return disputes.settle_disputes(TableSet(spark, fresh_dir(spark, "ratings")), read_table(spark, data_dir, RATED_POSTS))
