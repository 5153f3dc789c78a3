"""Results do not depend on the session time zone: periods are UTC, instants are instants."""

from __future__ import annotations

import pytest

from chirpscope.plans import hashtags, sentiment, stores

JOBS = [sentiment.sentiment_by_calendar_day, sentiment.sentiment_by_user_in_year, sentiment.sentiment_by_day_window,
        hashtags.top_hashtags_per_calendar_month, stores.current_day_sentiment_by_user, stores.window_labels]


def as_text(df):
    cols = [c for c, t in df.dtypes if not t.startswith("timestamp")]
    instants = [f"cast(unix_micros({c}) as string) as {c}" for c, t in df.dtypes if t == "timestamp"]
    return sorted(tuple(str(x) for x in r) for r in df.selectExpr(*cols, *instants).collect())


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_in_any_session_zone(spark, sf001, job):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(as_text(job(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert results[0] == results[1] == results[2]
