"""Decide by new human ratings whether a trained model replaces the word-list scorer."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpscope.operators.classifier import SentimentModel
from chirpscope.operators.scoring import Lexicon
from chirpscope.schemas import LABELS
from chirpscope.sources.table_set import TableSet

LEXICON, MODEL = "lexicon", "model"


def promote_better_scorer(tables: TableSet, rated: DataFrame, lexicon: Lexicon, cutoff) -> DataFrame:
    """Train a model on posts first rated before ``cutoff`` and compare both scorers on the posts since.

    ``agreement`` is the share of ratings with one of the five labels that equal the scorer's
    label. The model is promoted if it agrees more often; the lexicon stays on a tie and without
    ratings. Without ratings to learn from, the model labels nothing. The model is saved under
    the folder of ``tables``, and table ``scorer`` says which one :func:`promoted_scorer` loads.

    Returns one row per scorer: ``scorer``, ``ratings``, ``agreement`` and ``promoted``.
    """
    first = rated.groupBy("post_id").agg(F.min("rated_at").alias("first_rated"))
    rows = rated.select("post_id", "body", "label").join(first, "post_id").where(F.col("label").isin(*LABELS))
    old = rows.where(F.col("first_rated") < cutoff).select("body", "label")
    new = rows.where(F.col("first_rated") >= cutoff).select("body", "label")
    model = None if old.isEmpty() else SentimentModel.fit(old)
    labelled = new.withColumn(LEXICON, lexicon.label("body"))
    labelled = model.predict(labelled, out=MODEL) if model else labelled.withColumn(MODEL, F.lit(None).cast("string"))
    ratings, *hits = labelled.agg(F.count(F.lit(1)), *[F.count_if(F.col("label") == F.col(s)) for s in (LEXICON, MODEL)]).first()
    winner = MODEL if hits[1] > hits[0] else LEXICON
    folder = f"model-{uuid.uuid4().hex[:12]}" if model else None
    if model:
        model.save(f"{tables.root}/{folder}")
    results = [(scorer, ratings, n / ratings if ratings else None, scorer == winner, folder if scorer == MODEL else None)
               for scorer, n in zip((LEXICON, MODEL), hits)]
    tables.change({"scorer": rated.sparkSession.createDataFrame(
        results, "scorer string, ratings long, agreement double, promoted boolean, folder string").coalesce(1)})
    return tables.read("scorer").drop("folder")


def promoted_scorer(tables: TableSet, lexicon: Lexicon) -> Lexicon | SentimentModel:
    """The scorer that new posts are to be labelled with; the lexicon until a comparison was made."""
    if "scorer" not in tables.folders():
        return lexicon
    chosen = tables.read("scorer").where("promoted").first()
    return SentimentModel.load(f"{tables.root}/{chosen['folder']}") if chosen["scorer"] == MODEL else lexicon
