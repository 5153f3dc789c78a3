"""Reference SQL (DuckDB dialect) for repaired views, erased authors and the archive of posts."""

from chirpscope.plans.ingest_sql import DECODED, LATE_POSTS_ZERO_GRACE
from chirpscope.plans.hashtags_sql import TAGS
from chirpscope.plans.sentiment_sql import EVENT_TIME, window_start_sql
from chirpscope.plans.streams_sql import ANALYSED, RUN_STREAMING_APP, hashtag_views, sentiment_views


def _recovered(grain: str, days: int) -> str:
    """Late posts and tag occurrences per entry of the views of one window length."""
    late = f"""
      SELECT posts.* FROM posts JOIN late USING (kafka_partition, kafka_offset) WHERE window_days = {days}"""
    start = window_start_sql(days)
    return f"""
SELECT 'sentiment-by-{grain}' AS store, upper('{grain}') AS key, {start} AS window_start, count(*)::BIGINT AS recovered
FROM ({late}) GROUP BY ALL
UNION ALL SELECT 'sentiment-by-{grain}-user', nick, {start}, count(*)::BIGINT FROM ({late}) WHERE nick IS NOT NULL GROUP BY ALL
""" + ("" if days == 365 else f"""
UNION ALL SELECT 'hashtags-by-{grain}', key, {start}, count(*)::BIGINT
FROM (SELECT record_time, unnest({TAGS}) AS key FROM ({late})) GROUP BY ALL""")


REPAIR_LATE_WINDOWS = f"""
WITH posts AS ({ANALYSED}), late AS ({LATE_POSTS_ZERO_GRACE}), views AS ({RUN_STREAMING_APP}),
repaired AS ({" UNION ALL ".join(_recovered(grain, days) for grain, days in (("day", 1), ("month", 30), ("year", 365)))})
SELECT views.*, recovered FROM views JOIN repaired USING (store, key, window_start)"""

_OTHERS = f"SELECT * FROM ({ANALYSED}) WHERE nick IS DISTINCT FROM 'nightowl_relay'"
FORGET_AUTHOR = sentiment_views(_OTHERS, with_count=True) + "\nUNION ALL\n" + hashtag_views(_OTHERS, with_classes=True)

ARCHIVE_POSTS_ONCE = f"""
SELECT kafka_partition, kafka_offset, id, nick, body, timestamp, make_timestamp(epoch_us({EVENT_TIME.strip()})) AS event_time,
       make_timestamp(epoch_us(record_time)) AS record_time,
       count(*) OVER (PARTITION BY id, alone)::BIGINT AS deliveries
FROM (SELECT *, CASE WHEN id IS NULL THEN kafka_partition || '/' || kafka_offset END AS alone FROM ({DECODED}))
QUALIFY row_number() OVER (PARTITION BY id, alone ORDER BY record_time, kafka_partition, kafka_offset) = 1"""

_NEW_LIST = ANALYSED.replace("sentiment_lexicon", "changed_lexicon")
CHANGE_WORD_WEIGHT = f"""
WITH changed_lexicon AS (
  SELECT term, CASE WHEN term = 'late' THEN 0 ELSE weight END AS weight, is_negator FROM sentiment_lexicon
  UNION ALL SELECT 'late', 0, false WHERE NOT EXISTS (SELECT 1 FROM sentiment_lexicon WHERE term = 'late'))
SELECT * FROM ({sentiment_views(f"SELECT * FROM ({_NEW_LIST})", with_count=False)})
EXCEPT
SELECT * FROM ({sentiment_views(f"SELECT * FROM ({ANALYSED})", with_count=False)})"""
