"""Reference SQL (DuckDB dialect) for the hashtag jobs of :mod:`chirpscope.plans.hashtags`."""

from chirpscope.plans.sentiment_sql import EVENT_TIME, FIVE_COUNTS, window_end_sql, window_start_sql

TAGS = "regexp_extract_all(body, '#([A-Za-z0-9_]+)', 1)"

EXTRACT_HASHTAGS = f"SELECT id, body, {TAGS} AS hashtags FROM scored_posts"

ADD_HASHTAG_LIST = f"""
SELECT id, nick, body, timestamp, {TAGS} AS hashtags, len({TAGS})::BIGINT AS hashtag_count FROM scored_posts"""

OCCURRENCES = f"SELECT id, record_time, body, timestamp, unnest({TAGS}) AS hashtag FROM scored_posts"

EXPLODE_HASHTAG_OCCURRENCES = f"""
SELECT id, hashtag, make_timestamp(epoch_us(record_time)) AS record_time FROM ({OCCURRENCES})"""


def _counts(days: int) -> str:
    return (f"SELECT hashtag, {window_start_sql(days)} AS window_start, {window_end_sql(days)} AS window_end, "
            f"count(*)::BIGINT AS count FROM ({OCCURRENCES}) GROUP BY ALL")


HASHTAG_COUNTS_MONTH_WINDOW = _counts(30)
HASHTAG_COUNTS_DAY_WINDOW = _counts(1)
POPULAR_HASHTAGS_DAY_WINDOW = f"SELECT * FROM ({HASHTAG_COUNTS_DAY_WINDOW}) WHERE count > 5"
POPULAR_HASHTAGS_MONTH_WINDOW = f"SELECT * FROM ({HASHTAG_COUNTS_MONTH_WINDOW}) WHERE count > 5"


def _top(counts: str, group: str, cols: str, k: int = 10) -> str:
    return f"""
SELECT {cols}, rank::INTEGER AS rank, hashtag, count FROM (
  SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY count DESC, hashtag COLLATE C ASC) AS rank
  FROM ({counts})) WHERE rank <= {k}"""


TOP_HASHTAGS_PER_DAY = _top(HASHTAG_COUNTS_DAY_WINDOW, "window_start", "window_start, window_end")
TOP_HASHTAGS_PER_MONTH_WINDOW = _top(HASHTAG_COUNTS_MONTH_WINDOW, "window_start", "window_start, window_end")

CALENDAR_MONTH_COUNTS = f"""
SELECT date_trunc('month', CAST(make_timestamp(epoch_us(event_time)) AS DATE))::DATE AS month_start,
       hashtag, count(*)::BIGINT AS count
FROM (SELECT *, {EVENT_TIME} AS event_time FROM ({OCCURRENCES})) WHERE event_time IS NOT NULL GROUP BY ALL"""

TOP_HASHTAGS_PER_CALENDAR_MONTH = _top(CALENDAR_MONTH_COUNTS, "month_start", "month_start")

DISTINCT_TAGS = f"SELECT sentiment, record_time, unnest(list_distinct({TAGS})) AS hashtag FROM scored_posts"

SENTIMENT_BY_HASHTAG = f"SELECT hashtag, {FIVE_COUNTS} FROM ({DISTINCT_TAGS}) GROUP BY hashtag"

SENTIMENT_BY_HASHTAG_DAY_WINDOW = f"""
SELECT hashtag, {window_start_sql(1)} AS window_start, {window_end_sql(1)} AS window_end, {FIVE_COUNTS}
FROM ({DISTINCT_TAGS}) GROUP BY ALL"""

TOP_HASHTAGS_PER_AUTHOR = f"""
SELECT nick, rank::INTEGER AS rank, hashtag, count FROM (
  SELECT nick, hashtag, count(*)::BIGINT AS count,
         row_number() OVER (PARTITION BY nick ORDER BY count(*) DESC, hashtag COLLATE C ASC) AS rank
  FROM (SELECT nick, unnest({TAGS}) AS hashtag FROM scored_posts WHERE nick IS NOT NULL)
  GROUP BY nick, hashtag) WHERE rank <= 3"""

HASHTAG_SENTIMENT_SHIFT = f"""
WITH daily AS ({SENTIMENT_BY_HASHTAG_DAY_WINDOW}),
rated AS (
  SELECT hashtag, window_start,
         (very_negative + negative)::DOUBLE / (very_negative + negative + neutral + positive + very_positive)
           AS negative_share
  FROM daily WHERE very_negative + negative + neutral + positive + very_positive > 0)
SELECT hashtag, window_start, negative_share,
       lag(negative_share) OVER (PARTITION BY hashtag ORDER BY window_start) AS previous_share,
       negative_share - lag(negative_share) OVER (PARTITION BY hashtag ORDER BY window_start) AS shift
FROM rated"""
