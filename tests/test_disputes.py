"""Settled ratings against a plain loop over posts and raters."""

from __future__ import annotations

from collections import defaultdict
from math import prod

import pytest

from chirpscope.operators.classifier import SentimentModel
from chirpscope.operators.disputes import settle_disputes
from chirpscope.schemas import LABELS
from chirpscope.sources.table_set import TableSet


def plain(rows):
    votes = {}
    for r in sorted((r for r in rows if r["label"] in LABELS), key=lambda r: (r["rated_at"], r["rating_id"])):
        votes[r["post_id"], r["rater"]] = LABELS.index(r["label"])
    of_post = defaultdict(list)
    for (post, rater), label in votes.items():
        of_post[post].append((rater, label))
    q = {post: [sum(label == k for _, label in given) / len(given) for k in range(5)] for post, given in of_post.items()}
    for _ in range(20):
        common = [sum(p[k] for p in q.values()) / len(q) for k in range(5)]
        given, total = defaultdict(float), defaultdict(float)
        for (post, rater), label in votes.items():
            for k in range(5):
                given[rater, k, label] += q[post][k]
                total[rater, k] += q[post][k]
        new = {post: [common[k] * prod((1 + given[r, k, label]) / (5 + total[r, k]) for r, label in of_post[post]) for k in range(5)] for post in q}
        q = {post: [x / sum(p) for x in p] for post, p in new.items()}
    return q, of_post


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_settled_labels_equal_a_plain_loop(spark, data_root, tmp_path, folder):
    rated = spark.read.parquet(f"{data_root}/{folder}/rated_posts.parquet")
    tables = TableSet(spark, str(tmp_path / "set"))
    found = {r["post_id"]: r for r in settle_disputes(tables, rated).collect()}
    q, of_post = plain(rated.collect())
    assert set(found) == {r["post_id"] for r in rated.select("post_id").collect()}
    for post, r in found.items():
        assert r["ratings"] == len(of_post.get(post, []))
        if post in q:
            assert r["confidence"] == pytest.approx(max(q[post]), abs=1e-6)
            assert q[post][LABELS.index(r["label"])] == pytest.approx(max(q[post]), abs=1e-6)
        else:
            assert r["label"] is r["confidence"] is None
    raters = tables.read("raters").collect()
    assert sum(r["ratings"] for r in raters) == sum(map(len, of_post.values())) and all(0 <= r["reliability"] <= 1 + 1e-9 for r in raters)
    texts = rated.select("post_id", "body").dropDuplicates(["post_id"])
    model = SentimentModel.fit(tables.read("settled").join(texts, "post_id"))
    assert model.predict(texts).where("predicted is null").isEmpty()


def test_no_ratings(spark, data_root, tmp_path):
    rated = spark.read.parquet(f"{data_root}/sf0.001/rated_posts.parquet")
    assert settle_disputes(TableSet(spark, str(tmp_path / "a")), rated.where("false")).count() == 0
    none = settle_disputes(TableSet(spark, str(tmp_path / "b")), rated.where("label is null"))
    assert none.where("label is not null or ratings > 0").isEmpty()
