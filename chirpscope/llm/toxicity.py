"""Toxicity scores from weak supervision.

Many simple voters each know a few words or a pattern. A generative model estimates, without
looking at single labels, how often each voter speaks up in toxic and in clean texts and
which voters repeat each other. Its posterior labels then train a linear classifier on word
stems, which scores whole texts in the JVM.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpscope.llm.sampling import sample_per_class
from chirpscope.llm.tables import written

SAMPLED_PER_CLASS = 3_000

# Common English insults, as voters of related words.
INSULTS = (
    ("idiot", "idiots", "moron", "morons", "imbecile", "stupid", "dumb"),
    ("scum", "trash", "garbage", "filth", "vermin"),
    ("loser", "losers", "clown", "clowns", "fool", "coward"),
    ("pathetic", "worthless", "disgusting", "useless", "ugly"),
)
# Address with an insult to follow, and shouting.
PATTERNS = (r"(?i)\byou(?:'re| are)? (?:an? |such an? )?(?:\w+ )?(?:idiot|moron|loser|clown|fool|scum)\b",
            r"(?:\b\p{Lu}{3,}\b[!?]+\s*){3,}")
_LEARNED_VOTERS = 6
VOTING_STEMS = 400
VOCABULARY = 2_000
_STEM_LENGTHS = range(3, 9)


def distinct_words(text: Column) -> Column:
    """The distinct words of a text in lower case, from three letters on."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}{3,}"), F.lit(0)))


def stems(words: Column) -> Column:
    """Words with the beginnings that inflected forms share: ``idiot-`` stands for ``idiotic``, not for ``idiot``.

    ``words`` stands in the expression once, since Spark would find the words of a text anew for each use.
    """
    def forms(word: Column) -> Column:
        shorter = F.filter(F.array(*map(F.lit, _STEM_LENGTHS)), lambda length: length < F.char_length(word))
        return F.concat(F.array(word), F.transform(shorter, lambda length: F.concat(F.left(word, length), F.lit("-"))))

    return F.array_distinct(F.flatten(F.transform(words, forms)))


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLED_PER_CLASS,
                   doc_id: str = "doc_id", text: str = "text", label: str = "toxic", vocabulary_size: int = VOCABULARY,
                   voting_stems: int = VOTING_STEMS) -> PipelineModel:
    """Fit the voters, their model and the classifier on a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); null labels are left out, and of
    several labels of a document the higher counts. About ``per_class`` documents of each
    label are read. The classifier knows the ``vocabulary_size`` most telling word stems, and the
    ``voting_stems`` most telling of these are dealt to voters. Without a labelled toxic and a labelled clean text only the insults speak.
    """
    known = (labels.where(F.col(label).isNotNull()).groupBy(F.col("doc_id").cast("long").alias("labelled_id"))
             .agg(F.max(F.col(label).cast("int")).alias("label")))
    known = written(known, "known-labels")
    total = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    chosen = sample_per_class(known, "label", "labelled_id", per_class)
    # The sample is bounded by its two classes, so it can go to every task.
    sample = (docs.select(F.col(doc_id).cast("long").alias("labelled_id"), F.col(text).alias("text"))
              .join(F.broadcast(chosen), "labelled_id")
              .select("label", "text", stems(distinct_words(F.col("text"))).alias("stems")))
    sample = written(sample.repartition(16), "labelled-sample")
    vocabulary, lexicons = _telling_stems(sample, vocabulary_size, voting_stems)
    voters = [F.arrays_overlap("stems", _words(words)) for words in INSULTS + lexicons]
    voters += [F.regexp_like(F.coalesce("text", F.lit("")), F.lit(pattern)) for pattern in PATTERNS]
    votes = written(sample.select("stems", "label", F.array(*[v.cast("int") for v in voters]).alias("votes")), "votes")
    share = total.get(1, 0) / max(1, sum(total.values()))
    sampled = {row.label: row["count"] for row in votes.groupBy("label").count().collect()}
    weight = {1: share / max(1, sampled.get(1, 0)), 0: (1 - share) / max(1, sampled.get(0, 0))}
    patterns = votes.groupBy("votes").agg(*[F.count_if(F.col("label") == k).alias(f"n{k}") for k in (0, 1)]).collect()
    posterior = label_posteriors(np.array([row.votes for row in patterns]).reshape(len(patterns), len(voters)),
                                 np.array([row.n0 * weight[0] + row.n1 * weight[1] for row in patterns]), share)
    of_votes = F.create_map(*[part for row, p in zip(patterns, posterior)
                              for part in (F.lit(_code(row.votes)), F.lit(float(p)))]) if patterns else F.lit(None)
    code = F.array_join(F.transform("votes", lambda v: v.cast("string")), "")
    soft = votes.withColumn("posterior", of_votes[code] if patterns else F.lit(0.0))
    rows = soft.select("stems", F.explode(F.array(
        F.struct(F.lit(1.0).alias("y"), F.col("posterior").alias("w")),
        F.struct(F.lit(0.0).alias("y"), (1 - F.col("posterior")).alias("w")))).alias("part")
    ).select("stems", F.col("part.y").alias("y"), F.col("part.w").alias("w")).where("w > 0.001").coalesce(4)
    if len(sampled) < 2:
        rows = _insults_alone(docs.sparkSession)
    return Pipeline(stages=[
        CountVectorizerModel.from_vocabulary(vocabulary, inputCol="stems", outputCol="features", binary=True),
        LogisticRegression(featuresCol="features", labelCol="y", weightCol="w", regParam=1e-4, maxIter=50)]).fit(rows)


def score_toxicity(docs: DataFrame, model: PipelineModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` (0 to 1, higher is more likely toxic) and ``predicted``.

    One row per input row. Null and empty texts get the score of a text without any word.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), _known_stems(F.col(text), model).alias("stems"))
    return (model.transform(rows).select("doc_id", vector_to_array("probability")[1].alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def without_toxic(docs: DataFrame, model: PipelineModel, text: str = "text") -> DataFrame:
    """Keep the documents that score below 0.5, with all columns."""
    rows = docs.select(F.struct("*").alias("document"), _known_stems(F.col(text), model).alias("stems"))
    return model.transform(rows).where(vector_to_array("probability")[1] < 0.5).select("document.*")


def _insults_alone(spark: SparkSession) -> DataFrame:
    """Training rows that call a text toxic if it holds an insult."""
    insults = [([word], 1.0, 1.0) for words in INSULTS for word in words]
    return spark.createDataFrame([*insults, ([], 0.0, float(len(insults)))], "stems array<string>, y double, w double")


def _known_stems(text: Column, model: PipelineModel) -> Column:
    """The stems of those words that begin like one the model knows."""
    vocabulary = model.stages[0].vocabulary
    three = sorted({stem[:3] for stem in vocabulary if len(stem) == 4 and stem.endswith("-")})
    four = sorted({stem.removesuffix("-")[:4] for stem in vocabulary})
    return stems(F.filter(distinct_words(text), lambda w: F.left(w, F.lit(4)).isin(four) | F.left(w, F.lit(3)).isin(three)))


def _words(words: tuple[str, ...]) -> Column:
    return F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")


def _code(votes: list[int]) -> str:
    return "".join(map(str, votes))


def _telling_stems(sample: DataFrame, vocabulary_size: int, voting_stems: int) -> tuple[list[str], tuple[tuple[str, ...], ...]]:
    """The stems to classify by, and the most telling of them dealt to several voters.

    A stem tells something if labelled toxic texts have it at least five times as often as
    clean ones, counting one clean text more; a voter's stems at least twenty times as often.
    """
    sizes = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    known = sorted({word for words in INSULTS for word in words})
    if len(sizes) < 2:
        return known, ()
    found = (sample.select("label", F.explode("stems").alias("stem")).groupBy("stem")
             .agg(*[F.count_if(F.col("label") == k).alias(f"n{k}") for k in (0, 1)])
             .where((F.col("n1") >= 3) & (F.col("n1") / sizes[1] >= 5 * (F.col("n0") + 1) / sizes[0]))
             .orderBy(F.desc(F.col("n1") / sizes[1] - F.col("n0") / sizes[0]), "stem").limit(vocabulary_size).collect())
    strong = [row.stem for row in found if row.n1 / sizes[1] >= 20 * (row.n0 + 1) / sizes[0]][:voting_stems]
    vocabulary = sorted({*known, *(row.stem for row in found)})
    return vocabulary, tuple(tuple(strong[k::_LEARNED_VOTERS]) for k in range(min(_LEARNED_VOTERS, len(strong))))


def label_posteriors(votes: np.ndarray, weights: np.ndarray, share: float, rounds: int = 50) -> np.ndarray:
    """The probability that a text is toxic, for each pattern of votes.

    ``votes`` has a row of 0 and 1 per pattern, ``weights`` how common each pattern is, and
    ``share`` the known share of toxic texts. Expectation maximisation estimates how often
    each voter speaks up in either class. Voters that agree beyond what the class explains
    repeat each other, so each one's evidence is divided by the number of votes it echoes.
    """
    if not len(votes):
        return np.zeros(0)
    weights = weights / max(weights.sum(), 1e-12)
    share = min(max(share, 1e-4), 1 - 1e-4)
    toxic = np.where(votes.any(axis=1), 0.9, share / 10)
    echo = np.ones(votes.shape[1])
    for _ in range(rounds):
        evidence, spread = np.zeros(len(votes)), np.zeros((votes.shape[1],) * 2)
        for belief, sign in ((toxic, 1), (1 - toxic, -1)):
            mass = weights * belief
            rate = (mass @ votes + 1e-4) / (mass.sum() + 2e-4)
            evidence += sign * ((votes * np.log(rate) + (1 - votes) * np.log(1 - rate)) @ (1 / echo))
            centred = votes - rate
            spread += (centred * mass[:, None]).T @ centred
        deviation = np.sqrt(np.diag(spread)) + 1e-9
        echo = np.clip(spread / np.outer(deviation, deviation), 0, 1).sum(axis=1).clip(1)
        toxic = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + evidence, -30, 30)))
    return toxic
