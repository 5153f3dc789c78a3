"""Rule-based lexicon sentiment scorer.

score = sum of lexicon weights of the body's tokens, where a token right after a negator
has its weight negated. Tokens come from :func:`chirpscope.functions.text.tokens`. Scores
map to labels: <= -2 VERY_NEGATIVE, -1 NEGATIVE, 0 NEUTRAL, 1 POSITIVE, >= 2
VERY_POSITIVE. A null body has a null score and label; a body with no tokens scores 0.

The lexicon is a small dimension table. Its size is checked, then it becomes one constant map
in the expression, so batch jobs and streams score each row in the JVM with no join and no
shuffle. A larger table is refused.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpscope.functions.text import tokens
from chirpscope.schemas import LABELS

# Largest lexicon that becomes part of the scoring expression.
MAX_LEXICON_TERMS = 20_000


class Lexicon:
    """Term weights and negators, checked for size and held as constant maps."""

    def __init__(self, weights: dict[str, int], negators: set[str]):
        self.weights = dict(weights)
        self.negators = set(negators)

    @classmethod
    def from_table(cls, lexicon: DataFrame) -> "Lexicon":
        table = lexicon.select("term", "weight", "is_negator").where(F.col("term").isNotNull())
        rows = table.limit(MAX_LEXICON_TERMS + 1).collect()
        if len(rows) > MAX_LEXICON_TERMS:
            raise ValueError(f"the lexicon has more than {MAX_LEXICON_TERMS} terms")
        weights = {r["term"]: int(r["weight"] or 0) for r in rows}
        negators = {r["term"] for r in rows if r["is_negator"]}
        return cls(weights, negators)

    def _entries(self) -> Column:
        entries = {term: {"w": self.weights[term], "n": term in self.negators} for term in sorted(self.weights)}
        return F.from_json(F.lit(json.dumps(entries)), "map<string,struct<w:int,n:boolean>>")

    def score(self, body) -> Column:
        """Integer score of a body column; null for a null body."""
        return self._fold(body, lambda acc: acc["s"].cast("int"))

    def label(self, body) -> Column:
        """Five-class label of a body column; null for a null body (one pass, no score column)."""
        return self._fold(body, lambda acc: _label_of_clamped(acc["s"]))

    def _fold(self, body, finish) -> Column:
        body = F.col(body) if isinstance(body, str) else body
        entries = self._entries()

        no_hit = F.struct(F.lit(0).alias("w"), F.lit(False).alias("n"))
        # One lexicon lookup per token: (weight, is negator), zero weight for other words.
        hits = F.transform(tokens(body), lambda tok: F.coalesce(F.try_element_at(entries, tok), no_hit))

        def step(acc, hit):
            signed = F.when(acc["neg"], -hit["w"]).otherwise(hit["w"])
            return F.struct((acc["s"] + signed).alias("s"), hit["n"].alias("neg"))

        start = F.struct(F.lit(0).alias("s"), F.lit(False).alias("neg"))
        return F.when(body.isNotNull(), F.aggregate(hits, start, step, finish))


def _label_of_clamped(score: Column) -> Column:
    index = F.least(F.greatest(score, F.lit(-2)), F.lit(2)) + F.lit(3)
    return F.element_at(F.array(*[F.lit(label) for label in LABELS]), index)


def label_of_score(score) -> Column:
    """Five-class label of an integer score column: <= -2, -1, 0, 1, >= 2; null for null."""
    score = F.col(score) if isinstance(score, str) else score
    return F.when(score.isNotNull(), _label_of_clamped(score))


def score_posts(posts: DataFrame, lexicon: Lexicon, body: str = "body",
                score_col: str = "score", label_col: str = "sentiment") -> DataFrame:
    """Add the lexicon score and label of each post's body."""
    scored = posts.withColumn(score_col, lexicon.score(body))
    return scored.withColumn(label_col, label_of_score(score_col))


def lexicon_label(lexicon: Lexicon, body) -> Column:
    """The label alone, as one expression."""
    return lexicon.label(body)


def model_scorer(load_model: Callable[[], Callable[[pd.Series], pd.Series]]):
    """Plug in a user's own sentiment model as an Arrow-batched scalar iterator UDF.

    ``load_model`` runs once per task (not per row or batch) and returns a function from a
    pandas Series of bodies to a Series of labels. Use it as ``scorer(F.col("body"))``;
    null bodies come back null. This is the slow path: prefer :class:`Lexicon` or the Spark
    ML classifier when they fit.
    """
    @F.pandas_udf("string")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        predict = load_model()
        for bodies in batches:
            labels = pd.Series(predict(bodies.fillna("")), index=bodies.index, dtype="object")
            yield labels.where(bodies.notna(), None)

    return label


def label_posts(posts: DataFrame, lexicon: DataFrame, body: str = "body", score_col: str | None = None,
                label_col: str = "sentiment") -> DataFrame:
    """Add the lexicon label (and, if ``score_col`` is given, the score) of each post."""
    terms = Lexicon.from_table(lexicon)
    if score_col:
        return score_posts(posts, terms, body, score_col, label_col)
    return posts.withColumn(label_col, terms.label(body))
