"""The recurrent network against plain computations, and text scores against plain counts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from time import process_time

import numpy as np
import pytest
from pyspark.sql import functions as F

from chirpscope.llm.language_model import score_texts
from chirpscope.llm.recurrent import GatedModel, _sums_by

SCHEMA = "doc_id long, text string, learn boolean, row long, word string, score string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in two made-up languages, so that words tell which others follow; odd ones among them."""
    rng = random.Random(11)
    tongues = [[f"{a}{b}{end}" for a in "bdfgk" for b in "aeiou" for end in ends] for ends in (("ra", "ti", "no"), ("sch", "zen", "ur"))]
    texts = [" ".join(rng.choice(tongues[i % 2])[:rng.randint(3, 9)] for _ in range(rng.randint(1, 90))) for i in range(900)]
    texts += [None, "", " \n\t", "É é A a", "unseen0 unseen0 unseen1", "bara\x0bBARA", "x " * 20_000]
    rows = [(i, text, None if i == 5 else i % 10 != 0 and i < 903, 1, "w", "s") for i, text in enumerate(texts)]
    return rows + [rows[1], rows[0]]


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [None]


def plain_counts(rows):
    counts = Counter(word for _, text, learn, *_ in rows if learn for word in words_of(text))
    total = sum(counts.values())
    size = total + 0.1 * (len(counts) + 1)
    return sorted((i, len(words_of(text)), sum(w in counts for w in words_of(text)), total,
                   round(sum(math.log10((counts[w] + 0.1) / size) for w in words_of(text)), 5)) for i, text, *_ in rows)


@pytest.mark.parametrize("shared", [1 << 18, 20])
def test_counts_equal_plain_ones_and_the_model_beats_them(spark, rows, shared):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    scores = score_texts(docs, F.col("learn"), frequent=16, shared=shared, least_words=50_000).collect()
    got = sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 5)) for r in scores)
    for one, other in zip(got, plain_counts(rows), strict=True):
        assert one[:4] == other[:4] and one[4] == pytest.approx(other[4], abs=2e-5)
    unseen = [r for r in scores if r["doc_id"] % 10 == 0 and r["doc_id"] < 900]
    assert sum(r["score"] for r in unseen) > 0.97 * sum(r["base_score"] for r in unseen)
    assert all(r["score"] < 0 for r in scores)


def test_every_training_document_is_learned_from(spark):
    words = "one two three four five six seven eight nine ten".split()

    def unseen(turned):
        texts = [" ".join(words[::-1] if i == turned else words) for i in range(20)]
        docs = spark.createDataFrame([(i, text, i > 0) for i, text in enumerate(texts)], "doc_id long, text string, learn boolean").coalesce(1)
        return score_texts(docs, F.col("learn"), frequent=16, least_words=0).where("doc_id = 0").first()["score"]

    # Word counts stay the same when a document is turned round, so only the network can tell.
    whole = unseen(None)
    assert all(unseen(turned) != whole for turned in (5, 12, 19))


def test_without_training_rows_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b", None, 1, "w", "s"), (2, None, False, 1, "w", "s")], SCHEMA)
    found = score_texts(docs, F.col("learn")).orderBy("doc_id").collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in found] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert all(r["score"] < 0 for r in found)
    assert score_texts(docs.where("false"), F.col("learn")).collect() == []


@pytest.fixture(scope="module")
def model():
    return GatedModel(8, 3, class_size=3, hidden=4, seed=3)


def test_gradient_equals_finite_differences(model):
    rng = np.random.default_rng(1)
    symbols, state = rng.integers(0, 11, (7, 5)), np.zeros((5, 4), np.float32)
    gradient, _ = model._gradient(symbols, np.ones((7, 5), bool), state)

    def loss():
        states, _ = model._run(symbols, state)
        return -model._outputs(states.reshape(-1, 4), symbols.ravel()).astype(float).sum()

    for name, slopes in gradient.items():
        values = getattr(model, name)
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        old = values[at]
        values[at] = old + 0.01
        above = loss()
        values[at] = old - 0.01
        assert (above - loss()) / 0.02 == pytest.approx(slopes[at], rel=0.02, abs=1e-3)
        values[at] = old


def test_probabilities_add_up_and_state_outlives_windows(model):
    rng = np.random.default_rng(2)
    texts = [np.append(rng.integers(1, 11, n), 0) for n in (0, 1, 5, 70, 300, 300)]
    starts = np.cumsum([0] + [len(t) for t in texts[:-1]])
    whole = model.log_probabilities(np.concatenate(texts), starts, lanes=1, window=10_000)
    assert np.allclose(whole, model.log_probabilities(np.concatenate(texts), starts, lanes=4, window=7), atol=1e-4)
    for text, start in zip(texts, starts):  # a text has the same score on its own
        assert np.allclose(whole[start:start + len(text)], model.log_probabilities(text, np.array([0])), atol=1e-4)
    following = [model.log_probabilities(np.append(texts[3][:20], k), np.array([0]))[-1] for k in range(11)]
    assert np.exp(following).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("columns", [96, 15])
def test_rows_are_added_up_by_symbol(columns):
    rng = np.random.default_rng(4)
    symbols, rows = rng.zipf(1.3, 4096) % 1000, rng.standard_normal((4096, columns)).astype(np.float32)
    plain = np.zeros((1000, columns))
    np.add.at(plain, symbols, rows)
    assert np.allclose(_sums_by(symbols, rows, 1000), plain, atol=1e-3)


def test_adding_up_by_symbol_takes_less_time_than_column_by_column():
    rng = np.random.default_rng(4)
    symbols, rows = np.sort(rng.zipf(1.3, 4096) % 1000), rng.standard_normal((4096, 96)).astype(np.float32)
    first = np.unique(symbols, return_index=True)[1]

    def least_time(run):
        times = []
        for _ in range(50):
            began = process_time()
            run()
            times.append(process_time() - began)
        return min(times)

    assert least_time(lambda: _sums_by(symbols, rows, 1000)) < least_time(lambda: np.add.reduceat(rows, first, axis=0))
