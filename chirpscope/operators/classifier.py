"""A five-class sentiment classifier trained on human-rated post bodies, with Spark ML.

The model reads the body text only. Each known word adds its weight to the score of a post,
and a word right after an English negation subtracts it. The weights come from one linear
regression on the labels in order, from -2 (very negative) to 2 (very positive), with an L1
penalty that leaves filler words without weight. The model's size is bounded by its
vocabulary, whatever the size of the data, and equal bodies get equal labels.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpscope.functions.text import strip_non_ascii
from chirpscope.operators.scoring import label_of_score
from chirpscope.schemas import LABELS

VOCABULARY = 1_500
NEGATIONS = ("not", "no", "never", "cannot", "without", "hardly", "nor", "neither")
# Both chosen by cross-validation on rated posts. The penalty shrinks scores, so they are stretched again.
PENALTY = 0.0015
STRETCH = 2.0
# Longer posts weigh less in training, or a single one of thousands of words would decide the fit.
USUAL_WORDS = 14


def _with_words(df: DataFrame, body: str) -> DataFrame:
    """Add all words of a post, and apart from each other its plain and its negated words."""
    text = F.lower(F.coalesce(strip_non_ascii(body), F.lit("")))

    def negated(place: Column) -> Column:
        before = F.get("_words", place - 1)
        return F.coalesce(before.isin(*NEGATIONS) | before.endswith("n't"), F.lit(False))

    return (df.withColumn("_words", F.regexp_extract_all(text, F.lit("[a-z']+"), F.lit(0)))
            .withColumn("_plain", F.filter("_words", lambda _, place: ~negated(place)))
            .withColumn("_negated", F.filter("_words", lambda _, place: negated(place))))


class SentimentModel:
    """Fitted text classifier: ``predict`` adds one of the five labels per body."""

    def __init__(self, model: PipelineModel):
        self.model = model

    @classmethod
    def fit(cls, rated: DataFrame, body: str = "body", label: str = "label",
            vocabulary: int = VOCABULARY, penalty: float = PENALTY) -> "SentimentModel":
        """Train on the rows that have one of the five labels."""
        order = F.array_position(F.array(*map(F.lit, LABELS)), F.col(label)) - 3
        rows = _with_words(rated.where(F.col(label).isin(*LABELS)).select(body, label), body).select(
            "_words", "_plain", "_negated", order.cast("double").alias("_order"),
            (1 / F.pow(F.greatest(F.lit(1.0), F.size("_words") / USUAL_WORDS), F.lit(2.0))).alias("_weight"))
        # The opposite of each post has the opposite label; so a negated word gets minus the weight of the plain one.
        opposite = rows.select("_words", F.col("_negated").alias("_plain"), F.col("_plain").alias("_negated"),
                               (-F.col("_order")).alias("_order"), "_weight")
        words = CountVectorizer(inputCol="_words", outputCol="_counts", vocabSize=vocabulary).fit(rows).vocabulary
        return cls(Pipeline(stages=[
            CountVectorizerModel.from_vocabulary(words, inputCol="_plain", outputCol="_plain_counts"),
            CountVectorizerModel.from_vocabulary(words, inputCol="_negated", outputCol="_negated_counts"),
            VectorAssembler(inputCols=["_plain_counts", "_negated_counts"], outputCol="_features"),
            LinearRegression(featuresCol="_features", labelCol="_order", weightCol="_weight", predictionCol="_score",
                             regParam=penalty, elasticNetParam=1.0, standardization=False, fitIntercept=False),
        ]).fit(rows.unionByName(opposite)))

    def save(self, path: str) -> None:
        """Store the model in a new folder."""
        self.model.write().save(path)

    @classmethod
    def load(cls, path: str) -> "SentimentModel":
        return cls(PipelineModel.load(path))

    def predict(self, posts: DataFrame, body: str = "body", out: str = "predicted") -> DataFrame:
        """Add the label of each body; null for a null body."""
        scored = self.model.transform(_with_words(posts, body))
        label = label_of_score(F.round(F.col("_score") * STRETCH).cast("int"))
        return scored.select(*posts.columns, F.when(F.col(body).isNotNull(), label).alias(out))


def plurality_labels(rated: DataFrame, post: str = "post_id", label: str = "label") -> DataFrame:
    """Each post's strictly most frequent non-null label (posts with a tie get none)."""
    counts = rated.where(F.col(label).isNotNull()).groupBy(post, label).agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(post).agg(F.max("n").alias("top"))
    winners = counts.join(best, post).where(F.col("n") == F.col("top"))
    single = winners.groupBy(post).agg(F.count(F.lit(1)).alias("k"), F.first(label).alias("plurality"))
    return single.where(F.col("k") == 1).select(post, "plurality")
