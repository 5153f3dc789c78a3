"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs.

A streaming job run to completion with nothing dropped as late stores exactly the batch
answer, so these constants are batch SQL over the raw tables: the nine views over the
scored posts, over the posts analysed from the raw envelopes, and the analysed posts.
"""

from chirpscope.plans.hashtags_sql import HASHTAG_COUNTS_DAY_WINDOW, TAGS
from chirpscope.plans.ingest_sql import DECODED, scored
from chirpscope.plans.sentiment_sql import (EVENT_TIME, FIVE_COUNTS, SENTIMENT_BY_CALENDAR_MONTH, SENTIMENT_BY_USER,
                                            window_end_sql, window_start_sql)

CLASSES = "very_negative, negative, neutral, positive, very_positive"
NO_CLASSES = ", ".join(f"NULL::BIGINT AS {c}" for c in CLASSES.split(", "))
NO_WINDOW = "NULL::TIMESTAMP AS window_start, NULL::TIMESTAMP AS window_end"


def sentiment_views(source: str, with_count: bool) -> str:
    """The seven sentiment views of ``source`` (a subquery with nick, record_time, sentiment)."""
    count = ", NULL::BIGINT AS count" if with_count else ""
    parts = [f"SELECT 'sentiment-by-user' AS store, nick AS key, {NO_WINDOW}, {FIVE_COUNTS}{count} "
             f"FROM ({source}) WHERE nick IS NOT NULL GROUP BY nick"]
    for grain, days, key in (("year", 365, "YEAR"), ("month", 30, "MONTH"), ("day", 1, "DAY")):
        window = f"{window_start_sql(days)} AS window_start, {window_end_sql(days)} AS window_end"
        parts.append(f"SELECT 'sentiment-by-{grain}' AS store, '{key}' AS key, {window}, {FIVE_COUNTS}{count} "
                     f"FROM ({source}) GROUP BY ALL")
        parts.append(f"SELECT 'sentiment-by-{grain}-user' AS store, nick AS key, {window}, {FIVE_COUNTS}{count} "
                     f"FROM ({source}) WHERE nick IS NOT NULL GROUP BY ALL")
    return "\nUNION ALL\n".join(parts)


def hashtag_views(source: str, with_classes: bool, key_name: str = "key") -> str:
    """The two hashtag views of ``source`` (a subquery with body and record_time)."""
    classes = f"{NO_CLASSES}, " if with_classes else ""
    occurrences = f"SELECT record_time, unnest({TAGS}) AS hashtag FROM ({source})"
    parts = []
    for grain, days in (("month", 30), ("day", 1)):
        parts.append(f"SELECT 'hashtags-by-{grain}' AS store, hashtag AS {key_name}, "
                     f"{window_start_sql(days)} AS window_start, {window_end_sql(days)} AS window_end, "
                     f"{classes}count(*)::BIGINT AS count FROM ({occurrences}) GROUP BY ALL")
    return "\nUNION ALL\n".join(parts)


ANALYSED = f"""
SELECT kafka_partition, kafka_offset, id, nick, body, timestamp,
       make_timestamp(epoch_us({EVENT_TIME.strip()})) AS event_time,
       make_timestamp(epoch_us(record_time)) AS record_time, label AS sentiment
FROM ({scored(DECODED)})"""

SCORE_POST_STREAM = ANALYSED
RESUME_SCORING_AFTER_RESTART = ANALYSED

MAINTAIN_SENTIMENT_VIEWS = sentiment_views("SELECT * FROM scored_posts", with_count=False)
RESTART_VIEWS_FROM_CHECKPOINT = MAINTAIN_SENTIMENT_VIEWS
MAINTAIN_HASHTAG_VIEWS = hashtag_views("SELECT * FROM scored_posts", with_classes=False, key_name="hashtag")

RUN_STREAMING_APP = (sentiment_views(f"SELECT * FROM ({ANALYSED})", with_count=True) + "\nUNION ALL\n"
                     + hashtag_views(f"SELECT * FROM ({ANALYSED})", with_classes=True))
BACKFILL_VIEWS_FROM_RAW = RUN_STREAMING_APP

STREAM_SENTIMENT_BY_USER = SENTIMENT_BY_USER
STREAM_HASHTAG_COUNTS_BY_DAY = HASHTAG_COUNTS_DAY_WINDOW
STREAM_SENTIMENT_BY_CALENDAR_MONTH = SENTIMENT_BY_CALENDAR_MONTH

PUBLISH_SCORED_POSTS_JSON = f"""
SELECT kafka_partition, kafka_offset, nick AS key,
       json_object('id', id, 'nick', nick, 'body', body, 'timestamp', timestamp, 'sentiment', sentiment)::VARCHAR
         AS value
FROM ({ANALYSED})"""


def _topics(prefix: str = "demo") -> str:
    views = (sentiment_views("SELECT * FROM scored_posts", with_count=True) + "\nUNION ALL\n"
             + hashtag_views("SELECT * FROM scored_posts", with_classes=True))
    distribution = ("json_object('veryNegative', very_negative, 'negative', negative, 'neutral', neutral, "
                    "'positive', positive, 'veryPositive', very_positive)::VARCHAR")
    return f"""
SELECT '{prefix}-' || store AS topic, key, window_start, window_end,
       CASE WHEN store LIKE 'sentiment-%' THEN {distribution} ELSE CAST(count AS VARCHAR) END AS value
FROM ({views})"""


PUBLISH_VIEW_TOPICS = _topics()
