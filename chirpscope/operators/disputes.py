"""Settle the labels of posts that several people rated differently.

How often a rater picks each label for posts of each true label is estimated together with the
true labels (expectation maximisation after Dawid and Skene), so careful raters count for more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpscope.schemas import LABELS
from chirpscope.session import checkpoint_root
from chirpscope.sources.table_set import TableSet

_TRUE = range(len(LABELS))


def counted_ratings(rated: DataFrame) -> DataFrame:
    """Each rater's last rating of each post with one of the five labels: ``post_id``, ``rater``, ``label``."""
    last = F.max_by("label", F.struct("rated_at", "rating_id"))
    return rated.where(F.col("label").isin(*LABELS)).groupBy("post_id", "rater").agg(last.alias("label"))


def settle_disputes(tables: TableSet, rated: DataFrame, rounds: int = 20) -> DataFrame:
    """The likeliest true label of each post; also stores how reliable each rater is.

    Returns one row per post: ``post_id``, ``label``, ``confidence`` (its probability) and
    ``ratings`` (the number that counted; without any, label and confidence are null). Table
    ``raters`` then holds, per rater, ``ratings`` and ``reliability``: the chance that they give a
    post its true label. :class:`~chirpscope.operators.classifier.SentimentModel` can be fitted on
    the result, joined with the posts' texts.
    """
    checkpoint_root(rated.sparkSession)
    votes = tables.stage(counted_ratings(rated))
    shares = [F.avg((F.col("label") == label).cast("double")).alias(f"q{k}") for k, label in enumerate(LABELS)]
    beliefs = votes.groupBy("post_id").agg(*shares).checkpoint()
    for _ in range(0 if votes.isEmpty() else rounds):
        habits = _habits(votes, beliefs)
        common = beliefs.agg(*[F.ln(F.avg(f"q{k}")) for k in _TRUE]).first()
        evidence = votes.join(habits, ["rater", "label"]).groupBy("post_id").agg(*[F.sum(F.ln(f"c{k}")).alias(f"e{k}") for k in _TRUE])
        # The logarithm of 0 is null: a label that no post has any more stays impossible.
        weighed = evidence.select("post_id", *[(F.lit(common[k]).cast("double") + F.col(f"e{k}")).alias(f"w{k}") for k in _TRUE])
        top = F.greatest(*[f"w{k}" for k in _TRUE])
        parts = [F.coalesce(F.exp(F.col(f"w{k}") - top), F.lit(0.0)) for k in _TRUE]
        beliefs = weighed.select("post_id", *[(parts[k] / sum(parts[1:], parts[0])).alias(f"q{k}") for k in _TRUE]).checkpoint()
    best = F.greatest(*[f"q{k}" for k in _TRUE])
    label = F.coalesce(*[F.when(F.col(f"q{k}") == best, F.lit(name)) for k, name in enumerate(LABELS)])
    counts = votes.groupBy("post_id").agg(F.count(F.lit(1)).alias("ratings"))
    settled = (rated.select("post_id").distinct().join(counts, "post_id", "left")
               .join(beliefs.select("post_id", label.alias("label"), best.alias("confidence")), "post_id", "left")
               .select("post_id", "label", "confidence", F.coalesce("ratings", F.lit(0)).cast("long").alias("ratings")))
    tables.change({"settled": settled, "raters": _reliability(votes, beliefs)})
    return tables.read("settled")


def _habits(votes: DataFrame, beliefs: DataFrame) -> DataFrame:
    """For each rater and label given, its chance ``c<k>`` when label k is the true one."""
    given = votes.join(beliefs, "post_id").groupBy("rater", "label").agg(*[F.sum(f"q{k}").alias(f"s{k}") for k in _TRUE])
    of_rater = Window.partitionBy("rater")

    def chance(k: int) -> Column:
        return (1 + F.col(f"s{k}")) / (len(LABELS) + F.sum(f"s{k}").over(of_rater))

    return given.select("rater", "label", *[chance(k).alias(f"c{k}") for k in _TRUE])


def _reliability(votes: DataFrame, beliefs: DataFrame) -> DataFrame:
    right = F.coalesce(*[F.when(F.col("label") == name, F.col(f"q{k}")) for k, name in enumerate(LABELS)])
    return votes.join(beliefs, "post_id").groupBy("rater").agg(F.count(F.lit(1)).alias("ratings"), F.avg(right).alias("reliability"))
