"""Hand-worked and brute-force checks of the DataFrame operators."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from chirpscope.operators import changelog, hashtags
from chirpscope.operators.classifier import SentimentModel, plurality_labels
from chirpscope.operators.distributions import sentiment_distribution
from chirpscope.operators.lateness import late_records
from chirpscope.plans import hashtags as hashtag_jobs
from chirpscope.plans import ingest, models

# Labelled rows made up for the test, around window and year boundaries.
GOLDEN = [
    ("1", "ann", "2023-12-18 23:59:59", "POSITIVE"),
    ("2", "ann", "2023-12-19 00:00:00", "VERY_POSITIVE"),
    ("3", "bob", "2024-01-01 10:00:00", "NEGATIVE"),
    ("4", None, "2024-01-01 11:00:00", "NEUTRAL"),
    ("5", "bob", "2024-01-17 12:00:00", "POSITIVE"),
    ("6", "bob", "2024-01-17 23:59:59", "VERY_NEGATIVE"),
    ("7", "ann", "2024-01-18 00:00:00", "NEUTRAL"),
    ("8", "ann", "2024-01-18 01:00:00", "MIXED"),
    ("9", "ann", "2024-01-18 02:00:00", None),
]


def golden(spark):
    rows = [(i, n, datetime.fromisoformat(t), s) for i, n, t, s in GOLDEN]
    return spark.createDataFrame(rows, "id string, nick string, record_time timestamp, sentiment string")


def counts(df, key):
    return {r[key] if isinstance(key, str) else tuple(r[k] for k in key):
            (r["very_negative"], r["negative"], r["neutral"], r["positive"], r["very_positive"]) for r in df.collect()}


def test_golden_user_view(spark):
    got = counts(sentiment_distribution(golden(spark), by=["nick"]), "nick")
    assert got == {"ann": (0, 0, 1, 1, 1), "bob": (1, 1, 0, 1, 0)}


def test_golden_year_and_month_windows(spark):
    year = counts(sentiment_distribution(golden(spark), window_days=365), "window_start")
    assert year == {datetime(2022, 12, 19): (0, 0, 0, 1, 0), datetime(2023, 12, 19): (1, 1, 2, 1, 1)}
    month = counts(sentiment_distribution(golden(spark), window_days=30), "window_start")
    assert month == {datetime(2023, 11, 19): (0, 0, 0, 1, 0), datetime(2023, 12, 19): (1, 1, 1, 1, 1),
                     datetime(2024, 1, 18): (0, 0, 1, 0, 0)}


def test_unknown_labels_still_make_their_group_appear(spark):
    df = spark.createDataFrame([("zed", "MIXED"), ("zed", None), ("amy", "neutral")], "nick string, sentiment string")
    assert counts(sentiment_distribution(df, by=["nick"]), "nick") == {"zed": (0, 0, 0, 0, 0), "amy": (0, 0, 0, 0, 0)}
    total = sentiment_distribution(spark.createDataFrame([], "sentiment string")).collect()
    assert [tuple(r) for r in total] == [(0, 0, 0, 0, 0)]


def tag_posts(spark, bodies, when="2024-03-01 10:00:00"):
    t = datetime.fromisoformat(when)
    return spark.createDataFrame([(str(i), b, t) for i, b in enumerate(bodies)], "id string, body string, record_time timestamp")


def test_threshold_and_ties(spark):
    bodies = ["#a"] * 7 + ["#b"] * 6 + ["#c #c"] * 3 + ["#d"] * 5
    daily = hashtags.window_counts(tag_posts(spark, bodies), 1)
    assert sorted(r["hashtag"] for r in hashtags.popular(daily, 5).collect()) == ["a", "b", "c"]
    top2 = hashtags.top_per_window(daily, 2).collect()
    assert sorted((r["rank"], r["hashtag"], r["count"]) for r in top2) == [(1, "a", 7), (2, "b", 6)]


def test_top_ties_put_upper_case_first(spark):
    daily = hashtags.window_counts(tag_posts(spark, ["#b #B #a #A"]), 1)
    ranked = sorted((r["rank"], r["hashtag"]) for r in hashtags.top_per_window(daily, 10).collect())
    assert ranked == [(1, "A"), (2, "B"), (3, "a"), (4, "b")]


def log_rows(spark, rows):
    schema = ("store string, key string, window_start timestamp, window_end timestamp, value string, "
              "kafka_partition int, kafka_offset long, record_time timestamp")
    return spark.createDataFrame(rows, schema)


def test_restore_takes_newest_update_and_applies_deletions(spark):
    d, t = datetime(2024, 1, 1), datetime(2024, 1, 2)
    day = (d, d + timedelta(days=1))
    v = '{"veryNegative": %d, "negative": 0, "neutral": 1, "positive": 0, "veryPositive": null}'
    rows = [
        ("sentiment-by-user", "ann", None, None, v % 1, 0, 1, t),
        ("sentiment-by-user", "ann", None, None, v % 2, 0, 2, t),
        ("sentiment-by-user", "ann", None, None, v % 2, 0, 2, t),
        ("sentiment-by-user", "bob", None, None, v % 5, 1, 3, t),
        ("sentiment-by-user", "bob", None, None, None, 1, 4, t),
        ("hashtags-by-day", "x", *day, "5", 2, 7, t),
        ("hashtags-by-day", "x", *day, "9", 3, 7, t + timedelta(hours=1)),
        ("hashtags-by-day", "y", *day, "4.5", 3, 8, t),
    ]
    state = {(r["store"], r["key"]): r for r in changelog.restore(log_rows(spark, rows)).collect()}
    assert set(state) == {("sentiment-by-user", "ann"), ("hashtags-by-day", "x"), ("hashtags-by-day", "y")}
    ann = state[("sentiment-by-user", "ann")]
    assert (ann["very_negative"], ann["neutral"], ann["very_positive"], ann["count"]) == (2, 1, None, None)
    assert state[("hashtags-by-day", "x")]["count"] == 9
    assert state[("hashtags-by-day", "y")]["count"] is None
    compacted = changelog.newest_updates(log_rows(spark, rows))
    assert compacted.count() == 4
    assert sorted(map(tuple, changelog.restore(compacted).collect())) == sorted(map(tuple, changelog.restore(log_rows(spark, rows)).collect()))


def test_range_scan_includes_both_ends(spark):
    start = datetime(2023, 12, 19)
    rows = [("sentiment-by-month", "MONTH", start, start + timedelta(days=30), '{"neutral": 1}', 0, 0, start),
            ("sentiment-by-month", "MONTH", datetime(2024, 1, 18), datetime(2024, 2, 17), '{"neutral": 2}', 0, 1, start)]
    log = log_rows(spark, rows)
    at_boundary = changelog.current_window(log, "sentiment-by-month", 30, datetime(2024, 1, 18))
    assert at_boundary.count() == 2
    later = changelog.current_window(log, "sentiment-by-month", 30, datetime(2024, 1, 20))
    assert [r["window_start"] for r in later.collect()] == [datetime(2024, 1, 18)]


def brute_force_late(rows, sizes=(1, 30, 365)):
    out = set()
    by_partition = {}
    for p, o, t in set(rows):
        by_partition.setdefault(p, []).append((o, t))
    for p, items in by_partition.items():
        items.sort()
        newest = None
        for o, t in items:
            for days in sizes:
                size = days * 86_400_000_000
                micros = int((t - datetime(1970, 1, 1)).total_seconds() * 1_000_000)
                end = micros - micros % size + size
                if newest is not None and newest >= end:
                    out.add((p, o, days))
            newest = micros if newest is None else max(newest, micros)
    return out


def test_late_records_match_brute_force(spark):
    rng = random.Random(3)
    base = datetime(2024, 1, 1)
    rows = []
    for p in range(3):
        for o in range(400):
            rows.append((p, o, base + timedelta(hours=o * 2 + rng.choice([0, 0, 0, -30, -200, -1000]))))
    rows += rows[:50]
    df = spark.createDataFrame([(p, o, None, None, t) for p, o, t in rows],
                               "kafka_partition int, kafka_offset long, key string, value string, record_time timestamp")
    got = {(r["kafka_partition"], r["kafka_offset"], r["window_days"])
           for r in late_records(df, block_offsets=64).collect()}
    assert got == brute_force_late(rows)
    assert got


@pytest.mark.parametrize("job", ["batch", "stream"])
def test_approx_top_hashtags_within_bounds(spark, sf001, job):
    from chirpscope.plans import streams

    exact = hashtag_jobs.hashtag_counts_day_window(spark, sf001).collect()
    source = hashtag_jobs if job == "batch" else streams
    approx = source.approx_top_hashtags_per_day(spark, sf001).collect()
    truth = {}
    for r in exact:
        truth.setdefault(r["window_start"], {})[r["hashtag"]] = r["count"]
    listed = {}
    for r in approx:
        listed.setdefault(r["window_start"], []).append((r["hashtag"], r["estimate"]))
    assert set(listed) == set(truth)
    for window, tags in truth.items():
        got = listed[window]
        assert len(got) == min(10, len(tags)) and len({t for t, _ in got}) == len(got)
        tenth = sorted(tags.values(), reverse=True)[min(10, len(tags)) - 1]
        for tag, estimate in got:
            allowance = max(0.01 * tags[tag], 2)
            assert abs(estimate - tags[tag]) <= allowance
            assert tags[tag] >= tenth - allowance


def test_classifier_agrees_with_lexicon_on_half_of_all_posts(spark, sf001):
    posts = ingest.score_post_sentiment(spark, sf001).where("body is not null")
    labels = models.train_model(spark, sf001).predict(posts).select("sentiment", "predicted").collect()
    right = sum(row.sentiment == row.predicted for row in labels) / len(labels)
    constant = max(Counter(row.sentiment for row in labels).values()) / len(labels)
    assert right >= 0.5 > constant, right


def test_classifier_beats_constant_on_plurality_labels(spark, sf001):
    rated = spark.read.parquet(f"{sf001}/rated_posts.parquet")
    posts = rated.select("post_id", "body").dropDuplicates(["post_id"])
    predicted = SentimentModel.fit(rated).predict(posts)
    joined = predicted.join(plurality_labels(rated), "post_id").collect()
    hits = sum(r["predicted"] == r["plurality"] for r in joined)
    most_common = Counter(r["plurality"] for r in joined).most_common(1)[0][1]
    assert hits >= 0.5 * len(joined) and hits > most_common
    same_body = predicted.groupBy("body").agg(F.countDistinct("predicted").alias("n")).where("n > 1").count()
    assert same_body == 0


def test_report_prints_every_section_and_survives_a_failing_one(spark, sf001):
    from chirpscope.streaming.report import print_report

    log = spark.read.parquet(f"{sf001}/view_changelog.parquet")
    as_of = datetime(2025, 3, 20, 12)
    lines = []
    printed = print_report(log, as_of=as_of, emit=lines.append)
    expected = changelog.report(log, as_of)
    assert sum(printed.values()) == expected.count() == len(lines)
    assert sorted(lines) == sorted(r["line"] for r in expected.collect())
    broken = log.drop("value")
    messages = []
    printed = print_report(broken, as_of=as_of, emit=messages.append)
    assert set(printed.values()) == {-1} and len(messages) == 7


def test_approximate_counts_keep_their_error_with_more_tags_than_tracked(spark):
    error, share = 0.05, 0.02
    tracked = hashtags.tracked_items(error, share)
    counts = {f"hot{i}": 12_000 + 100 * i for i in range(10)}
    rare = spark.range(10 * tracked * 4).selectExpr(f"concat('#rare', id % {10 * tracked}) as body")
    hot = spark.createDataFrame(list(counts.items()), "tag string, n int").selectExpr("concat('#', tag) as body", "explode(sequence(1, n))").select("body")
    posts = hot.unionByName(rare).withColumn("record_time", F.lit(datetime(2024, 1, 1))).repartition(8)
    assert min(counts.values()) >= share * (sum(counts.values()) + 40 * tracked)
    found = {r["hashtag"]: r["estimate"] for r in hashtags.approx_top_per_window(posts, max_items_tracked=tracked).collect()}
    assert set(found) == set(counts)
    assert all(abs(found[tag] - n) <= error * n for tag, n in counts.items())
