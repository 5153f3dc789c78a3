"""Promoting a scorer and discovering topics."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from chirpscope.operators.classifier import SentimentModel
from chirpscope.operators.promotion import promote_better_scorer, promoted_scorer
from chirpscope.operators.scoring import Lexicon, label_posts
from chirpscope.operators.topics import post_topics
from chirpscope.plans import models, trends
from chirpscope.plans.ingest import load_lexicon
from chirpscope.schemas import LABELS
from chirpscope.sources.table_set import TableSet
from chirpscope.sources.tables import POST_STREAM, stream_table
from chirpscope.streaming import scoring

CUTOFF = datetime(2024, 10, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scorers_are_compared_on_new_posts(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    found = {r["scorer"]: r for r in models.promote_better_scorer(spark, data).collect()}
    rated = spark.read.parquet(f"{data}/rated_posts.parquet")
    rows = label_posts(rated, spark.read.parquet(f"{data}/sentiment_lexicon.parquet"), label_col="predicted").withColumn(
        "at", F.unix_micros("rated_at")).collect()
    first = {}
    for r in rows:
        first[r["post_id"]] = min(r["at"], first.get(r["post_id"], r["at"]))
    new = [r for r in rows if first[r["post_id"]] >= CUTOFF.timestamp() * 1e6 and r["label"] in LABELS]
    agreement = sum(r["label"] == r["predicted"] for r in new) / len(new)
    assert {r["ratings"] for r in found.values()} == {len(new)} and found["lexicon"]["agreement"] == pytest.approx(agreement)
    assert found["model"]["promoted"] == (found["model"]["agreement"] > agreement) != found["lexicon"]["promoted"]
    if len(new) >= 100:
        assert found["model"]["agreement"] > Counter(r["label"] for r in new).most_common(1)[0][1] / len(new)


def test_scoring_job_uses_the_promoted_scorer(spark, sf0001, tmp_path):
    # Made-up ratings: people mean the opposite of what the word list says.
    rated = spark.createDataFrame([(f"p{i}", f"the {word} number {i}", label, datetime(2024, month, 1))
                                   for i, (word, label, month) in enumerate([("queue", "VERY_NEGATIVE", 1), ("city", "VERY_POSITIVE", 1),
                                                                             ("queue", "VERY_NEGATIVE", 11), ("city", "VERY_POSITIVE", 11)] * 30)],
                                  "post_id string, body string, label string, rated_at timestamp")
    lexicon, tables = load_lexicon(spark, sf0001), TableSet(spark, str(tmp_path / "scorers"))
    assert promoted_scorer(tables, lexicon) is lexicon
    assert {r["scorer"]: r["promoted"] for r in promote_better_scorer(tables, rated, lexicon, CUTOFF).collect()} == {"lexicon": False, "model": True}
    scorer = promoted_scorer(tables, lexicon)
    assert isinstance(scorer, SentimentModel)
    scoring.start_scoring(stream_table(spark, sf0001, POST_STREAM), scorer, str(tmp_path / "records"), str(tmp_path / "state")).awaitTermination()
    posts = scoring.analysed(scoring.read_records(spark, str(tmp_path / "records")))
    assert posts.where("sentiment is null and body is not null or sentiment is not null and body is null").isEmpty()
    plain = posts.where("body not like '%city%' and body like '% queue %' and lower(body) not rlike \"not|no|n't|never\"")
    assert plain.where("sentiment like '%POSITIVE'").isEmpty() and not plain.isEmpty()
    for ratings in (rated.where("false"), rated.where("rated_at > '2024-10-01'"), rated.where("rated_at < '2024-10-01'")):
        assert promote_better_scorer(tables, ratings, lexicon, CUTOFF).where("promoted").first()["scorer"] == "lexicon"
    assert isinstance(promoted_scorer(tables, lexicon), Lexicon)


def test_topics_are_told_apart_and_named(spark):
    # Made-up posts about three subjects.
    subjects = [("train ticket station platform delay", "NEGATIVE"), ("goal match stadium keeper referee", "POSITIVE"),
                ("flour oven bread dough yeast", "NEUTRAL")]
    rows = [(" ".join(words.split()[(i + k) % 5] for k in range(3)) + " the #tag @me https://example.org/oven", label)
            for i in range(200) for words, label in subjects]
    odd = [(None, "POSITIVE"), ("", None), ("#only #tags", "odd")]
    posts = spark.createDataFrame(rows + odd, "body string, sentiment string")
    found = post_topics(posts, topics=3).collect()
    assert [r["topic"] for r in found] == [1, 2, 3, 4] and [r["posts"] for r in found] == [200, 200, 200, 3]
    assert {frozenset(r["name"].split(", ")) for r in found[:3]} == {frozenset(words.split()) for words, _ in subjects}
    assert all(max(r["negative"], r["positive"], r["neutral"]) == 200 for r in found[:3]) and found[3]["name"] is None
    assert post_topics(posts.where("false")).count() == 0 and post_topics(posts.where("body is null")).count() == 1


def test_each_post_is_given_its_topic_once(spark):
    posts = spark.createDataFrame([("train ticket station", "NEUTRAL"), ("flour oven bread", "POSITIVE")] * 20, "body string, sentiment string")
    plan = post_topics(posts, topics=2)._jdf.queryExecution().optimizedPlan().toString()
    assert "UDF" not in plan  # the model is applied before its results are counted in several ways


def test_topics_cover_all_posts(spark, sf001):
    found = trends.discover_post_topics(spark, sf001).collect()
    assert sum(r["posts"] for r in found) == spark.read.parquet(f"{sf001}/scored_posts.parquet").count()
    assert len(found) > 3 and sum(r["name"] is None for r in found) <= 1
