"""Hand-worked cases for the column functions and the lexicon scorer, on rows built here."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chirpscope.functions import payloads
from chirpscope.functions.text import hashtag_count, hashtags, strip_non_ascii
from chirpscope.functions.timestamps import event_time, wall_time
from chirpscope.operators.ingest import classify
from chirpscope.operators.scoring import Lexicon, label_of_score


def one_column(spark, values, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_strip_non_ascii_keeps_spaces(spark):
    out = one_column(spark, ["café 😀 ok", "", None, "#naïve :) #été", "plain"], strip_non_ascii)
    assert out == ["caf  ok", "", None, "#nave :) #t", "plain"]


def test_hashtags_from_raw_body(spark):
    bodies = ["#a #a #A x#b ##c # #1_x", "#naïve :) #été", "", None, "no tags here"]
    assert one_column(spark, bodies, hashtags) == [["a", "a", "A", "b", "c", "1_x"], ["na"], [], None, []]
    counts = one_column(spark, bodies, lambda c: hashtag_count(hashtags(c)))
    assert counts == [6, 1, 0, None, 0]


TIMESTAMPS = [
    ("2019-03-02T19:15:49.375558Z", datetime(2019, 3, 2, 19, 15, 49, 375558), datetime(2019, 3, 2, 19, 15, 49, 375558)),
    ("2019-03-02T23:30:00-02:00", datetime(2019, 3, 3, 1, 30), datetime(2019, 3, 2, 23, 30)),
    ("2019-03-02T19:15:49.123456789Z", datetime(2019, 3, 2, 19, 15, 49, 123456), datetime(2019, 3, 2, 19, 15, 49, 123456)),
    ("2019-03-02T19:15Z", datetime(2019, 3, 2, 19, 15), datetime(2019, 3, 2, 19, 15)),
    ("2019-03-02T19:15:49.5+05:30", datetime(2019, 3, 2, 13, 45, 49, 500000), datetime(2019, 3, 2, 19, 15, 49, 500000)),
    ("2019-03-02T19:15:49", None, None),
    ("2019-03-02", None, None),
    ("1551554149", None, None),
    ("yesterday", None, None),
    ("", None, None),
    ("2019-02-30T10:00:00Z", None, None),
    (None, None, None),
]


def test_event_time_and_wall_time(spark):
    texts = [t for t, _, _ in TIMESTAMPS]
    assert one_column(spark, texts, event_time) == [e for _, e, _ in TIMESTAMPS]
    assert one_column(spark, texts, wall_time) == [w for _, _, w in TIMESTAMPS]


# Payloads made up for the test, one per outcome.
PAYLOADS = [
    ('{"id":7}', "accepted", None),
    ('{"id": "1", "nick": null, "body": "hi", "timestamp": "t"}', "accepted", None),
    ('  {"body": "spaced"}  ', "accepted", None),
    ('{"id":"1","x":2}', "rejected", "unknown_field"),
    ('{"id":"1","body":{"a":1}}', "rejected", "bad_type"),
    ('{"id":"1","body":[1]}', "rejected", "bad_type"),
    ('{"lang":"en","body":{"a":1}}', "rejected", "unknown_field"),
    ('{"id":', "rejected", "malformed"),
    ('[{"id":"1"}]', "rejected", "malformed"),
    ("{'id':'1'}", "rejected", "malformed"),
    ("", "rejected", "malformed"),
    ('"just text"', "rejected", "malformed"),
    ("null", "skipped", None),
    (None, "skipped", None),
]


def test_payload_classification(spark):
    rows = [(0, i, None, v, datetime(2024, 1, 1)) for i, (v, _, _) in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, key string, value string, record_time timestamp")
    got = {r["kafka_offset"]: (r["status"], r["reason"]) for r in classify(df).collect()}
    assert [got[i] for i in range(len(PAYLOADS))] == [(s, r) for _, s, r in PAYLOADS]


def test_decoded_fields_keep_number_text(spark):
    df = spark.createDataFrame([('{"id": 7, "body": "a\\u00e9 b ", "nick": null}',)], "value string")
    row = df.select(*payloads.post_fields("value", payloads.parse("value"))).collect()[0]
    assert (row["id"], row["body"], row["nick"], row["timestamp"]) == ("7", "aé b ", None, None)


# A small lexicon made up for the test: love +2, great +1, good +1, bad -1, hate -2, awful -2.
TEST_LEXICON = Lexicon({"love": 2, "great": 1, "good": 1, "bad": -1, "hate": -2, "awful": -2,
                        "not": 0, "no": 0, "never": 0}, {"not", "no", "never"})

TEMPLATES = [
    ("I hate this awful thing :(", -4, "VERY_NEGATIVE"),
    ("This is not good", -1, "NEGATIVE"),
    ("Reading at the café", 0, "NEUTRAL"),
    ("A good start :)", 1, "POSITIVE"),
    ("Love it, great work", 3, "VERY_POSITIVE"),
    ("never never good", -1, "NEGATIVE"),
    ("GOOD!!! not-bad", 2, "VERY_POSITIVE"),
    ("", 0, "NEUTRAL"),
    (None, None, None),
]


def test_lexicon_rule_on_templates(spark):
    df = spark.createDataFrame([(b,) for b, _, _ in TEMPLATES], "body string")
    out = df.select(TEST_LEXICON.score("body").alias("s")).select("s", label_of_score("s").alias("l")).collect()
    assert [(r["s"], r["l"]) for r in out] == [(s, l) for _, s, l in TEMPLATES]


def brute_force_score(body, weights, negators):
    import re
    if body is None:
        return None
    toks = re.findall(r"[a-z']+", re.sub(r"[^\x00-\x7f]", "", body).lower())
    total = 0
    for i, t in enumerate(toks):
        w = weights.get(t, 0)
        total += -w if i > 0 and toks[i - 1] in negators else w
    return total


def test_lexicon_rule_matches_brute_force(spark):
    rng = random.Random(7)
    words = ["love", "Great", "good", "bad", "HATE", "awful", "not", "no", "never", "it's", "café", "x", "!", " ", "😀"]
    bodies = ["".join(rng.choice(words) + rng.choice([" ", "", ",", "  "]) for _ in range(rng.randint(0, 12)))
              for _ in range(300)]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in df.select(TEST_LEXICON.score("body")).collect()]
    want = [brute_force_score(b, TEST_LEXICON.weights, TEST_LEXICON.negators) for b in bodies]
    assert got == want


def test_oversized_lexicon_is_refused(spark, monkeypatch):
    from chirpscope.operators import scoring
    monkeypatch.setattr(scoring, "MAX_LEXICON_TERMS", 2)
    table = spark.createDataFrame([("a", 1, False), ("b", 1, False), ("c", 1, False)], "term string, weight int, is_negator boolean")
    with pytest.raises(ValueError):
        scoring.Lexicon.from_table(table)


def test_user_model_plugs_in_once_per_task(spark):
    from chirpscope.operators.scoring import model_scorer

    def load():
        # A toy model made up for the test: positive when the body mentions "good".
        return lambda bodies: bodies.str.contains("good").map({True: "POSITIVE", False: "NEUTRAL"})

    df = spark.createDataFrame([("so good",), ("meh",), (None,)], "body string")
    got = [r[0] for r in df.select(model_scorer(load)(F.col("body"))).collect()]
    assert got == ["POSITIVE", "NEUTRAL", None]


def test_fail_mode_stops_at_a_rejected_payload(spark):
    from chirpscope.operators.ingest import analysed_posts

    rows = [(0, 0, None, '{"id": "1", "body": "ok"}', datetime(2024, 1, 1)),
            (0, 1, None, '{"id": "2", "extra": 1}', datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, key string, value string, record_time timestamp")
    assert analysed_posts(df, TEST_LEXICON).count() == 1
    with pytest.raises(ValueError, match="rejected payload at partition 0 offset 1: unknown_field"):
        analysed_posts(df, TEST_LEXICON, on_error="fail")


def lexicon_table(spark, lexicon):
    rows = [(t, w, t in lexicon.negators) for t, w in lexicon.weights.items()]
    return spark.createDataFrame(rows, "term string, weight int, is_negator boolean")


def test_lexicon_of_thousands_of_terms_follows_the_rule(spark):
    from chirpscope.operators import scoring

    many = scoring.Lexicon({**{f"word{i}": i % 7 - 3 for i in range(3000)}, **TEST_LEXICON.weights}, TEST_LEXICON.negators)
    bodies = [b for b, _, _ in TEMPLATES] + ["word4 word13", "not word6", "word2999 x", None]
    posts = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "id int, body string")
    got = {r["id"]: r["score"] for r in
           scoring.label_posts(posts, lexicon_table(spark, many), score_col="score").collect()}
    assert got == {i: brute_force_score(b, many.weights, many.negators) for i, b in enumerate(bodies)}


def test_lexicon_above_the_limit_is_refused(spark, monkeypatch):
    from chirpscope.operators import scoring

    monkeypatch.setattr(scoring, "MAX_LEXICON_TERMS", 2)
    with pytest.raises(ValueError, match="more than 2 terms"):
        scoring.Lexicon.from_table(lexicon_table(spark, TEST_LEXICON))


def test_payload_must_be_exactly_one_object_and_numbers_keep_their_text(spark):
    from chirpscope.functions import payloads

    # Made-up payloads: text after the object, two objects, and numbers in several notations.
    long_id = "12345678901234567890123456789012345678901234567890"
    cases = {
        '{"id":"a"} xyz': None, '{"id":"a"}{"id":"b"}': None, '{"id":"a"},{"id":"b"}': None, '{"id":"a"},"x"': None,
        '{"id":7.10}': "7.10", '{"id": 7.0 }': "7.0", '{"id":1e3}': "1e3", '{"id":%s}' % long_id: long_id,
        '{"body":"\\"id\\": 5", "id": -6}': "-6", '{"id":"08"}': "08", '{"id":null}': None, ' {"id":true} ': "true"}
    rows = (spark.createDataFrame([(v,) for v in cases], "value string").withColumn("parsed", payloads.parse("value"))
            .withColumn("reason", payloads.reject_reason("value", "parsed"))
            .select("value", "reason", *payloads.post_fields("value", "parsed")).collect())
    assert {r["value"]: r["id"] for r in rows} == cases
    assert [r["reason"] for r in rows[:4]] == [payloads.MALFORMED] * 4 and not any(r["reason"] for r in rows[4:])

