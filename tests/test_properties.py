"""Laws the views obey, checked on small generated tables (posts made up for the test)."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chirpscope.operators.distributions import daily_author_counts, roll_up, sentiment_distribution
from chirpscope.operators.ingest import publishable
from chirpscope.schemas import CLASS_COLUMNS

NICKS = st.sampled_from(["ann", "Ann", "bob", " bob", "zoé", None])
LABELS = st.sampled_from(["VERY_NEGATIVE", "NEGATIVE", "NEUTRAL", "POSITIVE", "VERY_POSITIVE",
                          "neutral", "MIXED", "", None])
TIMES = st.integers(min_value=0, max_value=3 * 365 * 24).map(lambda h: datetime(2022, 12, 1) + timedelta(hours=h))
POSTS = st.lists(st.tuples(NICKS, TIMES, LABELS), min_size=0, max_size=60)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    return spark.createDataFrame(rows, "nick string, record_time timestamp, sentiment string")


def totals(df, keys):
    return {tuple(r[k] for k in keys): tuple(r[c] for c in CLASS_COLUMNS) for r in df.collect()}


@SETTINGS
@given(POSTS)
def test_counts_plus_other_labels_equal_rows(spark, rows):
    df = frame(spark, rows)
    (total,) = sentiment_distribution(df).collect()
    known = sum(total[c] for c in CLASS_COLUMNS)
    others = sum(1 for _, _, s in rows if s not in
                 ("VERY_NEGATIVE", "NEGATIVE", "NEUTRAL", "POSITIVE", "VERY_POSITIVE"))
    assert known + others == len(rows)


@SETTINGS
@given(POSTS)
def test_days_add_up_to_longer_windows_and_users_to_global(spark, rows):
    df = frame(spark, rows)
    daily = daily_author_counts(df)
    for days in (30, 365):
        direct = totals(sentiment_distribution(df, window_days=days), ["window_start"])
        assert totals(roll_up(daily, days, per_author=False), ["window_start"]) == direct
        per_user = totals(sentiment_distribution(df, by=["nick"], window_days=days), ["nick", "window_start"])
        assert totals(roll_up(daily, days, per_author=True), ["nick", "window_start"]) == per_user
        nulls = totals(sentiment_distribution(df.where(F.col("nick").isNull()), window_days=days), ["window_start"])
        summed = {}
        for (_, start), counts in list(per_user.items()) + [((None, k[0]), v) for k, v in nulls.items()]:
            summed[start] = tuple(a + b for a, b in zip(summed.get(start, (0,) * 5), counts))
        assert {(k,): v for k, v in summed.items()} == direct


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["2024-01-31T23:30:00Z", "2024-02-01T00:30:00+02:00", "2024-02-29T12:00Z",
                                           "2023-12-31T23:59:59.999999Z", "junk", None]), LABELS), max_size=40))
def test_calendar_days_add_up_to_months(spark, rows):
    df = spark.createDataFrame(rows, "timestamp string, sentiment string")
    days = sentiment_distribution(df, calendar="day").withColumn("month_start", F.trunc("day", "month"))
    by_month = days.groupBy("month_start").agg(*[F.sum(c).cast("long").alias(c) for c in CLASS_COLUMNS])
    assert totals(by_month, ["month_start"]) == totals(sentiment_distribution(df, calendar="month"), ["month_start"])


TEXT = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=30)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT)),
                min_size=1, max_size=20))
def test_published_json_round_trips(spark, rows):
    data = [(0, i, f"id{i}", nick, body, ts, "NEUTRAL") for i, (nick, body, ts) in enumerate(rows)]
    df = spark.createDataFrame(data, "kafka_partition int, kafka_offset long, id string, nick string, body string, "
                                     "timestamp string, sentiment string")
    for row, (nick, body, ts) in zip(sorted(publishable(df).collect(), key=lambda r: r["kafka_offset"]), rows):
        value = json.loads(row["value"])
        assert row["key"] == nick
        assert (value["nick"], value["body"], value["timestamp"]) == (nick, body, ts)
