"""Reference SQL (DuckDB dialect) for the sentiment-distribution jobs.

Each constant states, over the raw tables registered under their own names, what the
job of the same name in :mod:`chirpscope.plans.sentiment` returns. Tests run both and
compare. Instants are returned as naive UTC timestamps.
"""

FIVE_COUNTS = """
  count(*) FILTER (WHERE sentiment = 'VERY_NEGATIVE')::BIGINT AS very_negative,
  count(*) FILTER (WHERE sentiment = 'NEGATIVE')::BIGINT AS negative,
  count(*) FILTER (WHERE sentiment = 'NEUTRAL')::BIGINT AS neutral,
  count(*) FILTER (WHERE sentiment = 'POSITIVE')::BIGINT AS positive,
  count(*) FILTER (WHERE sentiment = 'VERY_POSITIVE')::BIGINT AS very_positive"""

THREE_COUNTS = """
  count(*) FILTER (WHERE sentiment IN ('VERY_NEGATIVE', 'NEGATIVE'))::BIGINT AS negative,
  count(*) FILTER (WHERE sentiment = 'NEUTRAL')::BIGINT AS neutral,
  count(*) FILTER (WHERE sentiment IN ('POSITIVE', 'VERY_POSITIVE'))::BIGINT AS positive"""


def window_start_sql(days: int, col: str = "record_time") -> str:
    """Epoch-aligned window start of ``col`` as a naive UTC timestamp."""
    size = days * 86_400_000_000
    return f"make_timestamp((epoch_us({col}) // {size}) * {size})"


def window_end_sql(days: int, col: str = "record_time") -> str:
    size = days * 86_400_000_000
    return f"make_timestamp((epoch_us({col}) // {size}) * {size} + {size})"


# The post's own timestamp text parsed as a UTC instant (TIMESTAMPTZ), else NULL.
EVENT_TIME = r"""
  CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})')
       THEN TRY_CAST(regexp_replace(regexp_replace(timestamp,
              '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})$', '\1:00\2'),
              '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) END"""

# UTC calendar date of an event_time column.
UTC_DAY = "CAST(make_timestamp(epoch_us(event_time)) AS DATE)"

WITH_EVENT_TIME = f"WITH timed AS (SELECT *, {EVENT_TIME} AS event_time FROM scored_posts)"

SENTIMENT_DISTRIBUTION_TOTAL = f"SELECT {FIVE_COUNTS} FROM scored_posts"

SENTIMENT_BY_USER = f"SELECT nick, {FIVE_COUNTS} FROM scored_posts WHERE nick IS NOT NULL GROUP BY nick"


def _global_window(days: int) -> str:
    return (f"SELECT {window_start_sql(days)} AS window_start, {window_end_sql(days)} AS window_end, "
            f"{FIVE_COUNTS} FROM scored_posts GROUP BY ALL")


def _user_window(days: int) -> str:
    return (f"SELECT nick, {window_start_sql(days)} AS window_start, {window_end_sql(days)} AS window_end, "
            f"{FIVE_COUNTS} FROM scored_posts WHERE nick IS NOT NULL GROUP BY ALL")


SENTIMENT_BY_YEAR_WINDOW = _global_window(365)
SENTIMENT_BY_MONTH_WINDOW = _global_window(30)
SENTIMENT_BY_DAY_WINDOW = _global_window(1)
SENTIMENT_BY_USER_YEAR_WINDOW = _user_window(365)
SENTIMENT_BY_USER_MONTH_WINDOW = _user_window(30)
SENTIMENT_BY_USER_DAY_WINDOW = _user_window(1)

PROJECT_AUTHOR_SENTIMENT = "SELECT nick, make_timestamp(epoch_us(record_time)) AS record_time, sentiment FROM scored_posts"

THREE_CLASS_BY_USER = f"SELECT nick, {THREE_COUNTS} FROM scored_posts WHERE nick IS NOT NULL GROUP BY nick"

SENTIMENT_BY_CALENDAR_DAY = f"""{WITH_EVENT_TIME}
SELECT {UTC_DAY} AS day, {FIVE_COUNTS} FROM timed WHERE event_time IS NOT NULL GROUP BY ALL"""

SENTIMENT_BY_CALENDAR_MONTH = f"""{WITH_EVENT_TIME}
SELECT date_trunc('month', {UTC_DAY})::DATE AS month_start, {FIVE_COUNTS}
FROM timed WHERE event_time IS NOT NULL GROUP BY ALL"""

SENTIMENT_BY_CALENDAR_YEAR = f"""{WITH_EVENT_TIME}
SELECT year({UTC_DAY})::INTEGER AS year, {FIVE_COUNTS} FROM timed WHERE event_time IS NOT NULL GROUP BY ALL"""

SENTIMENT_BY_USER_CALENDAR_YEAR = f"""{WITH_EVENT_TIME}
SELECT nick, year({UTC_DAY})::INTEGER AS year, {FIVE_COUNTS}
FROM timed WHERE event_time IS NOT NULL AND nick IS NOT NULL GROUP BY ALL"""

SENTIMENT_BY_USER_CALENDAR_MONTH = f"""{WITH_EVENT_TIME}
SELECT nick, date_trunc('month', {UTC_DAY})::DATE AS month_start, {FIVE_COUNTS}
FROM timed WHERE event_time IS NOT NULL AND nick IS NOT NULL GROUP BY ALL"""

SENTIMENT_BY_USER_IN_YEAR = f"""{WITH_EVENT_TIME}
SELECT nick, {FIVE_COUNTS}
FROM timed WHERE event_time IS NOT NULL AND nick IS NOT NULL AND year({UTC_DAY}) = 2024 GROUP BY nick"""

THREE_CLASS_BY_CALENDAR_DAY = f"""{WITH_EVENT_TIME}
SELECT {UTC_DAY} AS day, {THREE_COUNTS} FROM timed WHERE event_time IS NOT NULL GROUP BY ALL"""

MOST_NEGATIVE_AUTHORS = """
WITH per_author AS (
  SELECT nick,
         count(*) FILTER (WHERE sentiment IN ('VERY_NEGATIVE','NEGATIVE','NEUTRAL','POSITIVE','VERY_POSITIVE'))::BIGINT AS labelled,
         count(*) FILTER (WHERE sentiment IN ('VERY_NEGATIVE','NEGATIVE')) AS negatives
  FROM scored_posts WHERE nick IS NOT NULL GROUP BY nick),
ranked AS (
  SELECT nick, labelled, negatives / labelled::DOUBLE AS negative_share,
         row_number() OVER (ORDER BY negatives / labelled::DOUBLE DESC, nick COLLATE C ASC) AS rank
  FROM per_author WHERE labelled >= 20)
SELECT rank::INTEGER AS rank, nick, labelled, negative_share FROM ranked WHERE rank <= 10"""

AUTHOR_ACTIVITY_BY_DAY = f"""
SELECT nick, {window_start_sql(1)} AS window_start, {window_end_sql(1)} AS window_end, count(*)::BIGINT AS posts,
       count(*) FILTER (WHERE sentiment IN ('VERY_NEGATIVE','NEGATIVE','NEUTRAL','POSITIVE','VERY_POSITIVE'))::BIGINT AS labelled,
       CASE WHEN count(*) FILTER (WHERE sentiment IN ('VERY_NEGATIVE','NEGATIVE','NEUTRAL','POSITIVE','VERY_POSITIVE')) > 0
            THEN (count(*) FILTER (WHERE sentiment IN ('VERY_NEGATIVE','NEGATIVE')))::DOUBLE
                 / count(*) FILTER (WHERE sentiment IN ('VERY_NEGATIVE','NEGATIVE','NEUTRAL','POSITIVE','VERY_POSITIVE'))
       END AS negative_share
FROM scored_posts WHERE nick IS NOT NULL GROUP BY ALL"""
