"""Reference SQL (DuckDB dialect) for the change-log jobs of :mod:`chirpscope.plans.stores`."""

AS_OF = "TIMESTAMPTZ '2025-03-20 12:00:00+00'"

NEWEST = """
SELECT store, key, window_start, window_end, value, kafka_partition, kafka_offset, record_time FROM (
  SELECT *, row_number() OVER (PARTITION BY store, key, window_start
                               ORDER BY kafka_offset DESC, record_time DESC, kafka_partition DESC) AS rn
  FROM view_changelog) WHERE rn = 1"""


def _field(name: str) -> str:
    return (f"CASE WHEN store LIKE 'sentiment-%' "
            f"THEN TRY_CAST(json_extract(value, '$.{name}') AS BIGINT) END")


STATE = f"""
SELECT store, key, window_start, window_end,
       {_field('veryNegative')} AS very_negative, {_field('negative')} AS negative,
       {_field('neutral')} AS neutral, {_field('positive')} AS positive,
       {_field('veryPositive')} AS very_positive,
       CASE WHEN store LIKE 'hashtags-%' AND regexp_full_match(value, '\\s*-?\\d+\\s*')
            THEN TRY_CAST(trim(value) AS BIGINT) END AS count
FROM ({NEWEST}) WHERE value IS NOT NULL"""

NAIVE = ("make_timestamp(epoch_us(window_start)) AS window_start, "
         "make_timestamp(epoch_us(window_end)) AS window_end")
CLASSES = "very_negative, negative, neutral, positive, very_positive"

RESTORE_VIEWS_FROM_CHANGELOG = f"SELECT store, key, {NAIVE}, {CLASSES}, count FROM ({STATE})"

COMPACT_VIEW_CHANGELOG = f"""
SELECT store, key, {NAIVE}, value, kafka_partition, kafka_offset,
       make_timestamp(epoch_us(record_time)) AS record_time FROM ({NEWEST})"""

KEEP_VIEW_HISTORY = f"""
WITH instants AS (
  SELECT DISTINCT store, key, window_start, record_time,
         max({{'o': kafka_offset, 'r': record_time, 'p': kafka_partition, 'value': value, 'window_end': window_end}})
           OVER (PARTITION BY store, key, window_start ORDER BY record_time RANGE UNBOUNDED PRECEDING) AS u
  FROM view_changelog),
shown AS (SELECT store, key, window_start, record_time, u.window_end AS window_end, u.value AS value FROM instants),
decoded AS (
  SELECT *, {_field('veryNegative')} AS very_negative, {_field('negative')} AS negative, {_field('neutral')} AS neutral,
         {_field('positive')} AS positive, {_field('veryPositive')} AS very_positive,
         CASE WHEN store LIKE 'hashtags-%' AND regexp_full_match(value, '\\s*-?\\d+\\s*') THEN TRY_CAST(trim(value) AS BIGINT) END AS count
  FROM shown),
states AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN concat_ws('|', 'shown', coalesce(epoch_us(window_end)::VARCHAR, '-'), coalesce(very_negative::VARCHAR, '-'),
              coalesce(negative::VARCHAR, '-'), coalesce(neutral::VARCHAR, '-'), coalesce(positive::VARCHAR, '-'),
              coalesce(very_positive::VARCHAR, '-'), coalesce(count::VARCHAR, '-')) END AS state
  FROM decoded),
changes AS (SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY store, key, window_start ORDER BY record_time)),
periods AS (SELECT *, lead(record_time) OVER (PARTITION BY store, key, window_start ORDER BY record_time) AS next_time FROM changes)
SELECT store, key, {NAIVE}, {CLASSES}, count, make_timestamp(epoch_us(record_time)) AS valid_from,
       make_timestamp(epoch_us(next_time)) AS valid_to
FROM periods WHERE state IS NOT NULL"""

EXPIRE_OLD_WINDOWS = f"""
SELECT store, key, {NAIVE}, {CLASSES}, count FROM ({STATE})
WHERE store = 'sentiment-by-user'
   OR window_end + (window_end - window_start) > (SELECT max(record_time) FROM view_changelog)"""

CURRENT_USER_DISTRIBUTIONS = f"SELECT key AS nick, {CLASSES} FROM ({STATE}) WHERE store = 'sentiment-by-user'"


def current_window(store: str, days: int, key_alias: str = "key") -> str:
    return f"""
SELECT key AS {key_alias}, {NAIVE}, {CLASSES} FROM ({STATE})
WHERE store = '{store}' AND window_start BETWEEN {AS_OF} - INTERVAL {days} DAY AND {AS_OF}"""


CURRENT_YEAR_SENTIMENT = current_window("sentiment-by-year", 365)
CURRENT_MONTH_SENTIMENT = current_window("sentiment-by-month", 30)
CURRENT_DAY_SENTIMENT = current_window("sentiment-by-day", 1)
CURRENT_YEAR_SENTIMENT_BY_USER = current_window("sentiment-by-year-user", 365, "nick")
CURRENT_MONTH_SENTIMENT_BY_USER = current_window("sentiment-by-month-user", 30, "nick")
CURRENT_DAY_SENTIMENT_BY_USER = current_window("sentiment-by-day-user", 1, "nick")
WINDOW_RANGE_SCAN = current_window("sentiment-by-day-user", 7)

POPULAR_HASHTAGS_FROM_STORE = f"""
WITH entries AS (
  SELECT 'day' AS period, key AS hashtag, window_start, count FROM ({STATE})
  WHERE store = 'hashtags-by-day' AND window_start BETWEEN {AS_OF} - INTERVAL 1 DAY AND {AS_OF}
  UNION ALL
  SELECT 'month', key, window_start, count FROM ({STATE})
  WHERE store = 'hashtags-by-month' AND window_start BETWEEN {AS_OF} - INTERVAL 30 DAY AND {AS_OF}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY period, window_start ORDER BY count DESC, hashtag COLLATE C) AS rank
  FROM entries WHERE count > 5)
SELECT period, make_timestamp(epoch_us(window_start)) AS window_start, rank::INTEGER AS rank, hashtag, count
FROM ranked WHERE rank <= 10"""

WINDOW_LABELS = f"""
SELECT store, make_timestamp(epoch_us(window_start)) AS window_start,
       '[' || key || '@' || epoch_ms(window_start) || '/' || epoch_ms(window_end) || ']' AS label
FROM ({STATE}) WHERE store <> 'sentiment-by-user'"""

RECONCILE_RESTORED_VIEWS = f"""
WITH state AS ({STATE}),
tagged AS (
  SELECT CASE WHEN store LIKE 'sentiment-by-year%' THEN 'year'
              WHEN store LIKE 'sentiment-by-month%' THEN 'month' ELSE 'day' END AS grain,
         CASE WHEN store LIKE '%-user' THEN 'users' ELSE 'global' END AS side, *
  FROM state
  WHERE store IN ('sentiment-by-year-user', 'sentiment-by-month-user', 'sentiment-by-day-user')
     OR (store = 'sentiment-by-year' AND key = 'YEAR') OR (store = 'sentiment-by-month' AND key = 'MONTH')
     OR (store = 'sentiment-by-day' AND key = 'DAY')),
sums AS (
  SELECT grain, window_start,
         coalesce(sum(coalesce(very_negative, 0)) FILTER (WHERE side = 'global'), 0)::BIGINT AS g_very_negative,
         coalesce(sum(coalesce(very_negative, 0)) FILTER (WHERE side = 'users'), 0)::BIGINT AS u_very_negative,
         coalesce(sum(coalesce(negative, 0)) FILTER (WHERE side = 'global'), 0)::BIGINT AS g_negative,
         coalesce(sum(coalesce(negative, 0)) FILTER (WHERE side = 'users'), 0)::BIGINT AS u_negative,
         coalesce(sum(coalesce(neutral, 0)) FILTER (WHERE side = 'global'), 0)::BIGINT AS g_neutral,
         coalesce(sum(coalesce(neutral, 0)) FILTER (WHERE side = 'users'), 0)::BIGINT AS u_neutral,
         coalesce(sum(coalesce(positive, 0)) FILTER (WHERE side = 'global'), 0)::BIGINT AS g_positive,
         coalesce(sum(coalesce(positive, 0)) FILTER (WHERE side = 'users'), 0)::BIGINT AS u_positive,
         coalesce(sum(coalesce(very_positive, 0)) FILTER (WHERE side = 'global'), 0)::BIGINT AS g_very_positive,
         coalesce(sum(coalesce(very_positive, 0)) FILTER (WHERE side = 'users'), 0)::BIGINT AS u_very_positive
  FROM tagged GROUP BY ALL),
long AS (SELECT grain, window_start, unnest([{{'cls': 'very_negative', 'g': g_very_negative, 'u': u_very_negative}}, {{'cls': 'negative', 'g': g_negative, 'u': u_negative}}, {{'cls': 'neutral', 'g': g_neutral, 'u': u_neutral}}, {{'cls': 'positive', 'g': g_positive, 'u': u_positive}}, {{'cls': 'very_positive', 'g': g_very_positive, 'u': u_very_positive}}]) AS s FROM sums)
SELECT grain, make_timestamp(epoch_us(window_start)) AS window_start, s.cls AS class, s.g AS global_count,
       s.u AS users_count
FROM long WHERE s.g <> s.u"""


def report_line(heading: str, key_expr: str) -> str:
    parts = " || ', ' || ".join(f"'{c}: ' || coalesce(CAST({c} AS VARCHAR), 'null')" for c in CLASSES.split(", "))
    return f"'{{{heading}: ' || {key_expr} || ', sentiment: {{' || {parts} || '}}}}'"


def window_label() -> str:
    return "'[' || key || '@' || epoch_ms(window_start) || '/' || epoch_ms(window_end) || ']'"


def _section(section: str, store: str, days: int | None) -> str:
    if days is None:
        return f"SELECT '{section}' AS section, {report_line('user', 'key')} AS line FROM ({STATE}) WHERE store = '{store}'"
    heading = section if section in ("year", "month", "day") else "user"
    return (f"SELECT '{section}' AS section, {report_line(heading, window_label())} AS line FROM ({STATE}) "
            f"WHERE store = '{store}' AND window_start BETWEEN {AS_OF} - INTERVAL {days} DAY AND {AS_OF}")


PERIODIC_SENTIMENT_REPORT = "\nUNION ALL\n".join([
    _section("user", "sentiment-by-user", None),
    _section("year", "sentiment-by-year", 365),
    _section("month", "sentiment-by-month", 30),
    _section("day", "sentiment-by-day", 1),
    _section("year_user", "sentiment-by-year-user", 365),
    _section("month_user", "sentiment-by-month-user", 30),
    _section("day_user", "sentiment-by-day-user", 1),
])
